-- Per rate feed, days loaded in [2022-12-01, 2023-02-01) before its first day without a good fetch.
WITH good AS (
    SELECT DISTINCT feed, feed_date FROM rate_docs
    WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.rates') = 'OBJECT' AND feed_date >= DATE '2022-12-01' AND feed_date < DATE '2023-02-01'
), feeds AS (SELECT DISTINCT feed FROM rate_docs),
grid AS (
    SELECT feed, CAST(d AS DATE) AS day
    FROM feeds, range(DATE '2022-12-01', DATE '2023-02-01', INTERVAL 1 DAY) t(d)
), stops AS (
    SELECT feed, min(day) AS first_failed FROM grid g
    WHERE NOT EXISTS (SELECT 1 FROM good c WHERE c.feed = g.feed AND c.feed_date = g.day)
    GROUP BY feed
)
SELECT f.feed, CAST(coalesce(s.first_failed - DATE '2022-12-01', 62) AS INTEGER) AS days_loaded,
       CASE WHEN coalesce(s.first_failed - DATE '2022-12-01', 62) > 0
            THEN coalesce(CAST(s.first_failed - 1 AS DATE), DATE '2023-01-31') END AS last_loaded,
       s.first_failed
FROM feeds f LEFT JOIN stops s USING (feed)
