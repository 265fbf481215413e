-- Every current rate with its date's report-calendar attributes.
WITH cur AS (
    SELECT country_id, value, date, run_id, loaded_at
    FROM fx_rates
    QUALIFY row_number() OVER (PARTITION BY country_id, date
                               ORDER BY loaded_at DESC, run_id DESC, value DESC NULLS LAST) = 1
)
SELECT country_id, value, date, dayname(date) AS day_name,
       CAST(strftime(date, '%U') AS INTEGER) AS week_num,
       CAST(least(day(date) // 10 + 1, 3) AS INTEGER) AS decade,
       CAST(least(month(date) // 3 + 1, 4) AS INTEGER) AS quarter,
       CASE WHEN dayofweek(date) IN (0, 6) THEN 'YES' ELSE 'NO' END AS weekend
FROM cur
