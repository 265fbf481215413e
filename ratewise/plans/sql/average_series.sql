-- Mean of non-null current values per date over the 30 latest dates.
WITH cur AS (
    SELECT country_id, value, date, run_id, loaded_at
    FROM fx_rates
    QUALIFY row_number() OVER (PARTITION BY country_id, date
                               ORDER BY loaded_at DESC, run_id DESC, value DESC NULLS LAST) = 1
)
SELECT CAST(sum(value) AS DOUBLE) / count(value) AS value, date
FROM cur GROUP BY date ORDER BY date DESC LIMIT 30
