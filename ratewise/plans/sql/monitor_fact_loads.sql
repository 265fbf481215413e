-- One health line per fact table as of 2023-01-01.
SELECT fact, missing_dates, rows_cnt, days_cnt, last_date FROM (
SELECT 'fx_rates' AS fact,
       (SELECT count(*) FROM fx_rates) AS rows,
       (SELECT count(*) FROM range(DATE '2019-01-01', DATE '2023-01-01', INTERVAL 1 DAY) t(d)
        WHERE CAST(d AS DATE) >= (SELECT min(date) FROM fx_rates) AND CAST(d AS DATE) < DATE '2023-01-01'
          AND CAST(d AS DATE) NOT IN (SELECT date FROM fx_rates)) AS missing_dates,
       CASE WHEN CAST(h.total AS DOUBLE) / nullif(h.elapsed, 0)
                 BETWEEN h.recent_mean * 0.9 AND h.recent_mean * 1.1 THEN 'OK' ELSE 'WARNING' END AS rows_cnt,
       CASE WHEN h.days = h.elapsed THEN 'OK' ELSE 'WARNING' END AS days_cnt,
       (SELECT max(date) FROM fx_rates) AS last_date
FROM (
    SELECT (SELECT count(*) FROM fx_rates) AS total,
           (SELECT count(DISTINCT date) FROM fx_rates) AS days,
           CAST(DATE '2023-01-01' - (SELECT min(date) FROM fx_rates) AS INTEGER) AS elapsed,
           (SELECT avg(n) FROM (SELECT count(*) AS n FROM fx_rates GROUP BY date ORDER BY date DESC LIMIT 30)) AS recent_mean
) h
UNION ALL
SELECT 'covid_counts' AS fact,
       (SELECT count(*) FROM covid_counts) AS rows,
       (SELECT count(*) FROM range(DATE '2019-01-01', DATE '2023-01-01', INTERVAL 1 DAY) t(d)
        WHERE CAST(d AS DATE) >= (SELECT min(date) FROM covid_counts) AND CAST(d AS DATE) < DATE '2023-01-01'
          AND CAST(d AS DATE) NOT IN (SELECT date FROM covid_counts)) AS missing_dates,
       CASE WHEN CAST(h.total AS DOUBLE) / nullif(h.elapsed, 0)
                 BETWEEN h.recent_mean * 0.9 AND h.recent_mean * 1.1 THEN 'OK' ELSE 'WARNING' END AS rows_cnt,
       CASE WHEN h.days = h.elapsed THEN 'OK' ELSE 'WARNING' END AS days_cnt,
       (SELECT max(date) FROM covid_counts) AS last_date
FROM (
    SELECT (SELECT count(*) FROM covid_counts) AS total,
           (SELECT count(DISTINCT date) FROM covid_counts) AS days,
           CAST(DATE '2023-01-01' - (SELECT min(date) FROM covid_counts) AS INTEGER) AS elapsed,
           (SELECT avg(n) FROM (SELECT count(*) AS n FROM covid_counts GROUP BY date ORDER BY date DESC LIMIT 30)) AS recent_mean
) h
)
