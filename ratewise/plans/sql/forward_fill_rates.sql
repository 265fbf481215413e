-- Every day of each code's span with the last known non-null value carried forward.
WITH cur AS (
    SELECT country_id, value, date, run_id, loaded_at
    FROM fx_rates
    QUALIFY row_number() OVER (PARTITION BY country_id, date
                               ORDER BY loaded_at DESC, run_id DESC, value DESC NULLS LAST) = 1
),
spans AS (SELECT country_id, min(date) AS lo, max(date) AS hi FROM cur GROUP BY 1),
grid AS (
    SELECT country_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date
    FROM spans
), j AS (
    SELECT g.country_id, g.date, c.value FROM grid g
    LEFT JOIN cur c ON c.country_id = g.country_id AND c.date = g.date
)
SELECT country_id, date,
       last_value(value IGNORE NULLS) OVER (PARTITION BY country_id ORDER BY date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value,
       value IS NULL AS filled
FROM j
