-- Landed rates without a stored row, or with another stored value.
WITH rate_good AS (
    SELECT fetch_id, feed, feed_date, fetched_at, json_extract(body, '$.rates') AS rates
    FROM rate_docs WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.rates') = 'OBJECT'
), rate_members AS (
    SELECT fetch_id, feed, feed_date, fetched_at, rates, unnest(json_keys(rates)) AS k FROM rate_good
), rate_new AS (
    SELECT k AS country_id, CASE WHEN json_type(rates, '$."' || k || '"') NOT IN ('NULL', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN TRY_CAST(rates ->> ('$."' || k || '"') AS DECIMAL(24,12)) END AS value, feed_date AS date,
           fetch_id AS run_id, fetched_at AS loaded_at, fetch_id, feed
    FROM rate_members
), landed AS (
    SELECT * FROM rate_new
    QUALIFY row_number() OVER (PARTITION BY country_id, date ORDER BY loaded_at DESC, fetch_id DESC) = 1
), stored AS (
    SELECT * FROM fx_rates
    QUALIFY row_number() OVER (PARTITION BY country_id, date
                               ORDER BY loaded_at DESC, run_id DESC, value DESC NULLS LAST) = 1
)
SELECT l.country_id, l.date, l.fetch_id, l.value AS landed_value, s.value AS stored_value,
       CASE WHEN s.country_id IS NULL THEN 'missing' WHEN s.loaded_at < l.loaded_at THEN 'outdated'
            ELSE 'replaced' END AS problem
FROM landed l LEFT JOIN stored s ON s.country_id = l.country_id AND s.date = l.date
WHERE s.country_id IS NULL OR s.value IS DISTINCT FROM l.value
