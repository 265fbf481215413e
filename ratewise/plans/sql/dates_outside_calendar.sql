-- Fact dates absent from the report calendar, with their row counts.
WITH cal AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2019-01-01', DATE '2023-01-01', INTERVAL 1 DAY) t(d))
SELECT 'fx_rates' AS fact, date, count(*) AS rows FROM fx_rates
WHERE date NOT IN (SELECT date FROM cal) GROUP BY date
UNION ALL
SELECT 'covid_counts', date, count(*) FROM covid_counts
WHERE date NOT IN (SELECT date FROM cal) GROUP BY date
