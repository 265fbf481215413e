-- Weekly spread over mean of current rates beside the mean active cases of the enriched rows.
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
    SELECT country_id, CAST(year(date) AS INTEGER) AS year,
           CAST(strftime(date, '%U') AS INTEGER) AS week_num,
           CAST(max(value) - min(value) AS DOUBLE)
             / nullif(CAST(sum(value) AS DOUBLE) / count(value), 0) AS delta_coef
    FROM cur GROUP BY 1, 2, 3
), cases AS (
    SELECT country_id, CAST(year(date) AS INTEGER) AS year,
           CAST(strftime(date, '%U') AS INTEGER) AS week_num,
           avg(CAST(active_cases AS DOUBLE)) AS mean_active_cases,
           count(active_cases) AS case_rows
    FROM enriched GROUP BY 1, 2, 3
)
SELECT coef.country_id, coef.year, coef.week_num, delta_coef, mean_active_cases,
       CAST(case_rows AS BIGINT) AS case_rows
FROM coef JOIN cases USING (country_id, year, week_num)
