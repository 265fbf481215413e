-- One row per rates member of every good rate fetch, dated by the requested day.
WITH rate_good AS (
    SELECT fetch_id, feed, feed_date, fetched_at, json_extract(body, '$.rates') AS rates
    FROM rate_docs WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.rates') = 'OBJECT'
), rate_members AS (
    SELECT fetch_id, feed, feed_date, fetched_at, rates, unnest(json_keys(rates)) AS k FROM rate_good
), rate_new AS (
    SELECT k AS country_id, CASE WHEN json_type(rates, '$."' || k || '"') NOT IN ('NULL', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN TRY_CAST(rates ->> ('$."' || k || '"') AS DECIMAL(24,12)) END AS value, feed_date AS date,
           fetch_id AS run_id, fetched_at AS loaded_at, fetch_id, feed
    FROM rate_members
)
SELECT fetch_id, feed, country_id, value, date FROM rate_new
