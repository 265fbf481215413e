-- Daily change against the previous observation (rounded to 5 places), dense-ranked per date.
WITH cur AS (
    SELECT country_id, value, date, run_id, loaded_at
    FROM fx_rates
    QUALIFY row_number() OVER (PARTITION BY country_id, date
                               ORDER BY loaded_at DESC, run_id DESC, value DESC NULLS LAST) = 1
), prev AS (
    SELECT country_id, value, date,
           round(lag(value) OVER (PARTITION BY country_id ORDER BY date), 5) AS p
    FROM cur
), chg AS (
    SELECT country_id, value, date,
           abs(CAST(p - value AS DOUBLE) / nullif(CAST(value + p AS DOUBLE), 0) / 2) AS raw
    FROM prev
)
SELECT country_id, round(raw, 6) AS delta_coef, date,
       CAST(dense_rank() OVER (PARTITION BY date ORDER BY raw ASC NULLS FIRST) AS INTEGER) AS place
FROM chg
