-- Current rates that are missing, not positive, or ten times off both neighbours.
WITH cur AS (
    SELECT country_id, value, date, run_id, loaded_at
    FROM fx_rates
    QUALIFY row_number() OVER (PARTITION BY country_id, date
                               ORDER BY loaded_at DESC, run_id DESC, value DESC NULLS LAST) = 1
), placed AS (
    SELECT country_id, date, value,
           (SELECT max_by(p.value, p.date) FROM cur p
            WHERE p.country_id = c.country_id AND p.date < c.date AND p.value > 0) AS previous_value,
           (SELECT min_by(n.value, n.date) FROM cur n
            WHERE n.country_id = c.country_id AND n.date > c.date AND n.value > 0) AS next_value
    FROM cur c
), judged AS (
    SELECT country_id, date, value,
           CASE WHEN value IS NULL THEN 'missing' WHEN value <= 0 THEN 'not_positive'
                WHEN value > 10 * greatest(previous_value, next_value)
                     AND previous_value IS NOT NULL AND next_value IS NOT NULL THEN 'spike'
                WHEN 10 * value < least(previous_value, next_value)
                     AND previous_value IS NOT NULL AND next_value IS NOT NULL THEN 'spike' END AS reason,
           previous_value, next_value
    FROM placed
)
SELECT * FROM judged WHERE reason IS NOT NULL
