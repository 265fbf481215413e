-- Every current rate over the latest earlier or same-day rate of QRX above 0.
WITH cur AS (
    SELECT country_id, value, date, run_id, loaded_at
    FROM fx_rates
    QUALIFY row_number() OVER (PARTITION BY country_id, date
                               ORDER BY loaded_at DESC, run_id DESC, value DESC NULLS LAST) = 1
)
SELECT r.country_id, r.date, b.date AS base_date,
       CAST(r.value AS DOUBLE) / CAST(b.value AS DOUBLE) AS rebased
FROM cur r ASOF LEFT JOIN (SELECT date, value FROM cur WHERE country_id = 'QRX' AND value > 0) b
     ON r.date >= b.date
