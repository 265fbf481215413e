-- Per code and month: min, max, mean, first and last value, and observation count.
WITH cur AS (
    SELECT country_id, value, date, run_id, loaded_at
    FROM fx_rates
    QUALIFY row_number() OVER (PARTITION BY country_id, date
                               ORDER BY loaded_at DESC, run_id DESC, value DESC NULLS LAST) = 1
)
SELECT country_id, CAST(date_trunc('month', date) AS DATE) AS month,
       min(value) AS min_value, max(value) AS max_value,
       CAST(sum(value) AS DOUBLE) / count(value) AS avg_value,
       first(value ORDER BY date ASC) AS first_value, first(value ORDER BY date DESC) AS last_value,
       count(*) AS observations
FROM cur GROUP BY 1, 2
