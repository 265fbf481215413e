-- Each code's rate 30 days before, at and 30 days after the peak of its country's active cases.
WITH cur AS (
    SELECT country_id, value, date, run_id, loaded_at
    FROM fx_rates
    QUALIFY row_number() OVER (PARTITION BY country_id, date
                               ORDER BY loaded_at DESC, run_id DESC, value DESC NULLS LAST) = 1
), cc AS (
    SELECT country_name, confirmed, deaths, recovered, date, run_id, loaded_at
    FROM covid_counts
    QUALIFY row_number() OVER (PARTITION BY country_name, date
                               ORDER BY loaded_at DESC, run_id DESC, confirmed DESC NULLS LAST,
                                        deaths DESC NULLS LAST, recovered DESC NULLS LAST) = 1
), enriched AS (
SELECT r.country_id, r.value, r.date,
       CAST(c.confirmed - c.deaths - c.recovered AS BIGINT) AS active_cases
FROM cur r
LEFT JOIN currency_dim d ON replace(strip_accents(lower(rtrim(d.cur_id, ' '))), 'ø', 'o') = replace(strip_accents(lower(rtrim(r.country_id, ' '))), 'ø', 'o')
LEFT JOIN cc c ON replace(strip_accents(lower(rtrim(c.country_name, ' '))), 'ø', 'o') = replace(strip_accents(lower(rtrim(d.country, ' '))), 'ø', 'o') AND c.date = r.date
), peaks AS (
    SELECT country_id, date AS peak_date, active_cases AS peak_cases FROM enriched
    WHERE active_cases IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country_id ORDER BY active_cases DESC, date) = 1
), found AS (
    SELECT p.*,
           (SELECT max_by(value, date) FROM cur WHERE country_id = p.country_id AND value IS NOT NULL
                AND date <= p.peak_date - 30) AS rate_before,
           (SELECT max_by(value, date) FROM cur WHERE country_id = p.country_id AND value IS NOT NULL
                AND date <= p.peak_date) AS rate_at,
           (SELECT max_by(value, date) FROM cur WHERE country_id = p.country_id AND value IS NOT NULL
                AND date <= p.peak_date + 30) AS rate_after
    FROM peaks p
)
SELECT *, CAST(rate_at - rate_before AS DOUBLE) / nullif(CAST(rate_before AS DOUBLE), 0) AS change_before,
       CAST(rate_after - rate_at AS DOUBLE) / nullif(CAST(rate_at AS DOUBLE), 0) AS change_after
FROM found
