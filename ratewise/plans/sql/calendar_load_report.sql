-- Rows and distinct series loaded for each day of the report calendar.
WITH days AS (
    SELECT CAST(d AS DATE) AS date FROM range(DATE '2019-01-01', DATE '2023-01-01', INTERVAL 1 DAY) t(d)
)
SELECT date, CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month,
       CAST(year(date) AS INTEGER) AS year, dayname(date) AS day_name, monthname(date) AS month_name,
       CAST(strftime(date, '%U') AS INTEGER) AS week_num,
       CAST(least(day(date) // 10 + 1, 3) AS INTEGER) AS decade,
       CAST(least(month(date) // 3 + 1, 4) AS INTEGER) AS quarter,
       CASE WHEN dayofweek(date) IN (0, 6) THEN 'YES' ELSE 'NO' END AS weekend,
       (SELECT count(*) FROM fx_rates f WHERE f.date = d.date) AS rate_rows,
       (SELECT count(DISTINCT country_id) FROM fx_rates f WHERE f.date = d.date) AS rate_codes,
       (SELECT count(*) FROM covid_counts f WHERE f.date = d.date) AS case_rows,
       (SELECT count(DISTINCT country_name) FROM covid_counts f WHERE f.date = d.date) AS case_countries
FROM days d
