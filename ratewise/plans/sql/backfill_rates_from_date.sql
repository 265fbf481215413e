-- Rate facts after loading every good fetch dated on or after 2022-10-01.
WITH rate_good AS (
    SELECT fetch_id, feed, feed_date, fetched_at, json_extract(body, '$.rates') AS rates
    FROM rate_docs WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.rates') = 'OBJECT'
      AND feed_date >= DATE '2022-10-01'
), rate_members AS (
    SELECT fetch_id, feed, feed_date, fetched_at, rates, unnest(json_keys(rates)) AS k FROM rate_good
), rate_new AS (
    SELECT k AS country_id, CASE WHEN json_type(rates, '$."' || k || '"') NOT IN ('NULL', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN TRY_CAST(rates ->> ('$."' || k || '"') AS DECIMAL(24,12)) END AS value, feed_date AS date,
           fetch_id AS run_id, fetched_at AS loaded_at, fetch_id, feed
    FROM rate_members
),
all_rows AS (
    SELECT country_id, value, date, run_id, loaded_at FROM fx_rates
    UNION ALL SELECT country_id, value, date, run_id, loaded_at FROM rate_new
), reduced AS (
    SELECT * FROM all_rows
    QUALIFY row_number() OVER (PARTITION BY country_id, date
                               ORDER BY loaded_at DESC, run_id DESC, value DESC NULLS LAST) = 1
)
SELECT country_id, value, date, loaded_at FROM reduced
