-- Rate facts after loading the window's latest good fetches, each feed stopped at its first failed day.
WITH rate_good AS (
    SELECT fetch_id, feed, feed_date, fetched_at, json_extract(body, '$.rates') AS rates
    FROM rate_docs WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.rates') = 'OBJECT'
), rate_chosen AS (
    SELECT * FROM rate_good WHERE feed_date >= DATE '2022-12-01' AND feed_date < DATE '2023-02-01'
    QUALIFY row_number() OVER (PARTITION BY feed, feed_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
), feeds AS (SELECT DISTINCT feed FROM rate_docs),
grid AS (
    SELECT feed, CAST(d AS DATE) AS day
    FROM feeds, range(DATE '2022-12-01', DATE '2023-02-01', INTERVAL 1 DAY) t(d)
), stops AS (
    SELECT feed, min(day) AS first_failed FROM grid g
    WHERE NOT EXISTS (SELECT 1 FROM rate_chosen c WHERE c.feed = g.feed AND c.feed_date = g.day)
    GROUP BY feed
), rate_members AS (
    SELECT c.fetch_id, c.feed, c.feed_date, c.fetched_at, c.rates, unnest(json_keys(c.rates)) AS k
    FROM rate_chosen c LEFT JOIN stops s ON s.feed = c.feed
    WHERE s.first_failed IS NULL OR c.feed_date < s.first_failed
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
