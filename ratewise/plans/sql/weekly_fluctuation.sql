-- Weekly spread over mean per code and Sunday-based week (years merged), dense-ranked per week.
WITH cur AS (
    SELECT country_id, value, date, run_id, loaded_at
    FROM fx_rates
    QUALIFY row_number() OVER (PARTITION BY country_id, date
                               ORDER BY loaded_at DESC, run_id DESC, value DESC NULLS LAST) = 1
),
g AS (
    SELECT country_id, CAST(strftime(date, '%U') AS INTEGER) AS week_num,
           CAST(max(value) - min(value) AS DOUBLE)
             / nullif(CAST(sum(value) AS DOUBLE) / count(value), 0) AS delta_coef
    FROM cur GROUP BY 1, 2
)
SELECT country_id, delta_coef, week_num,
       CAST(dense_rank() OVER (PARTITION BY week_num ORDER BY delta_coef ASC NULLS FIRST) AS INTEGER) AS place
FROM g
