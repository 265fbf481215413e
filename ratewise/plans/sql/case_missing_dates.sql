-- Report-calendar days from the first case date up to 2023-01-01 with no case row.
WITH cal AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2019-01-01', DATE '2023-01-01', INTERVAL 1 DAY) t(d))
SELECT date FROM cal
WHERE date >= (SELECT min(date) FROM covid_counts) AND date < DATE '2023-01-01'
  AND date NOT IN (SELECT date FROM covid_counts)
