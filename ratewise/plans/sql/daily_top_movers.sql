-- Per date, the codes with the three largest dense ranks of daily change.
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
),
ranked AS (
    SELECT date, country_id, raw,
           CAST(dense_rank() OVER (PARTITION BY date ORDER BY raw DESC) AS INTEGER) AS rank
    FROM chg WHERE raw IS NOT NULL
)
SELECT date, country_id, round(raw, 6) AS delta_coef, rank FROM ranked WHERE rank <= 3
