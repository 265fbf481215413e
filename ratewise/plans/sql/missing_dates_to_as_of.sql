-- Days of the calendar extended to 2023-01-31 with no rate row, from the first rate date.
SELECT CAST(d AS DATE) AS date FROM range(DATE '2019-01-01', DATE '2023-02-01', INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) >= (SELECT min(date) FROM fx_rates) AND CAST(d AS DATE) < DATE '2023-02-01'
  AND CAST(d AS DATE) NOT IN (SELECT date FROM fx_rates)
