-- Dates whose row count departs by more than 10% from the mean of the 30 preceding loaded dates.
WITH daily AS (SELECT date, count(*) AS rows FROM fx_rates GROUP BY date),
w AS (
    SELECT date, rows,
           avg(rows) OVER (ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS trailing_mean,
           count(*) OVER (ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS prior
    FROM daily
)
SELECT date, rows, CAST(trailing_mean AS DOUBLE) AS trailing_mean FROM w
WHERE prior >= 30 AND NOT (rows BETWEEN trailing_mean * 0.9 AND trailing_mean * 1.1)
