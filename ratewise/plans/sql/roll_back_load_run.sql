-- What each rate of one load run was, and what it is without the run's rows.
WITH before AS (
    SELECT country_id, date, value FROM fx_rates
    QUALIFY row_number() OVER (PARTITION BY country_id, date
                               ORDER BY loaded_at DESC, run_id DESC, value DESC NULLS LAST) = 1
), after AS (
    SELECT country_id, date, value, true AS stays FROM fx_rates WHERE run_id <> 4294972296
    QUALIFY row_number() OVER (PARTITION BY country_id, date
                               ORDER BY loaded_at DESC, run_id DESC, value DESC NULLS LAST) = 1
)
SELECT t.country_id, t.date, b.value AS value_before, a.value AS value_after,
       CASE WHEN a.stays IS NULL THEN 'removed' WHEN b.value IS NOT DISTINCT FROM a.value THEN 'same'
            ELSE 'changed' END AS outcome
FROM (SELECT DISTINCT country_id, date FROM fx_rates WHERE run_id = 4294972296) t
JOIN before b USING (country_id, date) LEFT JOIN after a USING (country_id, date)
