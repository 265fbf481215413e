-- Errors of the straight-line forecast and of the repeated last rate, per code.
WITH cur AS (
    SELECT country_id, value, date, run_id, loaded_at
    FROM fx_rates
    QUALIFY row_number() OVER (PARTITION BY country_id, date
                               ORDER BY loaded_at DESC, run_id DESC, value DESC NULLS LAST) = 1
), obs AS (
    SELECT country_id, date, value, row_number() OVER (PARTITION BY country_id ORDER BY date) AS n
    FROM cur WHERE value IS NOT NULL
), forecast AS (
    SELECT o.country_id, o.date, any_value(o.value) AS value,
           regr_intercept(p.value, date_diff('day', o.date, p.date)) AS line, max_by(p.value, p.date) AS last
    FROM obs o JOIN obs p ON p.country_id = o.country_id AND p.n BETWEEN o.n - 30 AND o.n - 1
    WHERE o.n > 10 GROUP BY o.country_id, o.date
)
SELECT country_id, count(*) AS forecasts,
       round(sum(abs(line - value)) / nullif(CAST(sum(abs(value)) AS DOUBLE), 0), 6) AS line_error,
       round(CAST(sum(abs(last - value)) AS DOUBLE) / nullif(CAST(sum(abs(value)) AS DOUBLE), 0), 6) AS repeat_error
FROM forecast GROUP BY country_id
