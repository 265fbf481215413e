-- Cumulative confirmed cases per country and calendar day, carried over gaps, and their growth in seven days.
WITH cc AS (
    SELECT replace(strip_accents(lower(rtrim(country_name, ' '))), 'ø', 'o') AS match_form, date, confirmed
    FROM covid_counts
    QUALIFY row_number() OVER (PARTITION BY country_name, date
                               ORDER BY loaded_at DESC, run_id DESC, confirmed DESC NULLS LAST,
                                        deaths DESC NULLS LAST, recovered DESC NULLS LAST) = 1
), counts AS (
    SELECT match_form, date, max(confirmed) AS confirmed FROM cc WHERE confirmed IS NOT NULL GROUP BY 1, 2
), days AS (
    SELECT match_form, CAST(unnest(range(min(date), max(date) + 1, INTERVAL 1 DAY)) AS DATE) AS date
    FROM counts GROUP BY match_form
), filled AS (
    SELECT d.match_form, d.date, c.confirmed IS NOT NULL AS reported,
           last_value(c.confirmed IGNORE NULLS) OVER (PARTITION BY d.match_form ORDER BY d.date) AS confirmed
    FROM days d LEFT JOIN counts c USING (match_form, date)
)
SELECT match_form, date, confirmed,
       confirmed - lag(confirmed, 7) OVER (PARTITION BY match_form ORDER BY date) AS new_cases, reported
FROM filled
