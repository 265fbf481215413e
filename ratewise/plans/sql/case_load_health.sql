-- Volume and day-count verdicts of the case loads as of 2023-01-01.
WITH daily AS (SELECT date, count(*) AS rows FROM covid_counts GROUP BY date),
recent AS (SELECT avg(rows) AS recent_mean FROM (SELECT rows FROM daily ORDER BY date DESC LIMIT 30)),
s AS (
    SELECT CAST(sum(rows) AS BIGINT) AS total_rows, CAST(count(*) AS BIGINT) AS distinct_dates,
           CAST(DATE '2023-01-01' - min(date) AS INTEGER) AS elapsed
    FROM daily
)
SELECT CASE WHEN distinct_dates > 0 THEN total_rows END AS total_rows,
       CASE WHEN distinct_dates > 0 THEN distinct_dates END AS distinct_dates,
       elapsed, CAST(recent_mean AS DOUBLE) AS recent_mean,
       CASE WHEN CAST(total_rows AS DOUBLE) / nullif(elapsed, 0)
                 BETWEEN recent_mean * 0.9 AND recent_mean * 1.1 THEN 'OK' ELSE 'WARNING' END AS rows_cnt,
       CASE WHEN distinct_dates = elapsed THEN 'OK' ELSE 'WARNING' END AS days_cnt
FROM s, recent
