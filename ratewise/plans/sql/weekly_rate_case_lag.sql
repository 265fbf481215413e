-- Per code and lag of 0-4 weeks: correlation of the weekly spread over mean of current rates
-- (weeks keyed by their Sunday) with the change in mean active cases from the week before,
-- taken that many weeks earlier; null with fewer than two pairs or a constant side.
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
),
enriched AS (
    SELECT r.country_id, r.date, c.confirmed - c.deaths - c.recovered AS active_cases
    FROM cur r
    LEFT JOIN currency_dim d ON replace(strip_accents(lower(rtrim(d.cur_id, ' '))), 'ø', 'o') = replace(strip_accents(lower(rtrim(r.country_id, ' '))), 'ø', 'o')
    LEFT JOIN cc c ON replace(strip_accents(lower(rtrim(c.country_name, ' '))), 'ø', 'o') = replace(strip_accents(lower(rtrim(d.country, ' '))), 'ø', 'o') AND c.date = r.date
), coef AS (
    SELECT country_id, date - CAST(dayofweek(date) AS INTEGER) AS week,
           CAST(max(value) - min(value) AS DOUBLE)
             / nullif(CAST(sum(value) AS DOUBLE) / count(value), 0) AS coef
    FROM cur GROUP BY 1, 2
), cases AS (
    SELECT country_id, date - CAST(dayofweek(date) AS INTEGER) AS week,
           avg(CAST(active_cases AS DOUBLE)) AS mean_active
    FROM enriched GROUP BY 1, 2
), change AS (
    SELECT a.country_id, a.week, a.mean_active - b.mean_active AS case_change
    FROM cases a JOIN cases b ON b.country_id = a.country_id AND b.week = a.week - 7
    WHERE a.mean_active IS NOT NULL AND b.mean_active IS NOT NULL
), pairs AS (
    SELECT c.country_id, (c.week - h.week) // 7 AS lag_weeks, c.coef, h.case_change
    FROM coef c JOIN change h ON h.country_id = c.country_id
     AND c.week - h.week BETWEEN 0 AND 28 AND (c.week - h.week) % 7 = 0
    WHERE c.coef IS NOT NULL
)
SELECT country_id, CAST(lag_weeks AS INTEGER) AS lag_weeks, CAST(count(*) AS BIGINT) AS pairs,
       CASE WHEN count(*) >= 2 AND var_pop(coef) > 0 AND var_pop(case_change) > 0
            THEN corr(coef, case_change) END AS correlation
FROM pairs GROUP BY 1, 2
