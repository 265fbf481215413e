-- Per month, rows loaded more than seven days after their date, and the longest delay.
WITH d AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month,
           CAST(CAST(timezone('UTC', loaded_at) AS DATE) - date AS INTEGER) AS delay
    FROM fx_rates
)
SELECT month, count(*) AS late_rows, CAST(max(delay) AS INTEGER) AS max_delay
FROM d WHERE delay > 7 GROUP BY month
