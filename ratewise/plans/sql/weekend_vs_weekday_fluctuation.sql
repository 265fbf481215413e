-- Mean daily change per code on weekend days against weekdays.
WITH cur AS (
    SELECT country_id, value, date, run_id, loaded_at
    FROM fx_rates
    QUALIFY row_number() OVER (PARTITION BY country_id, date
                               ORDER BY loaded_at DESC, run_id DESC, value DESC NULLS LAST) = 1
), prev AS (
    SELECT country_id, value, date,
           round(lag(value) OVER (PARTITION BY country_id ORDER BY date), 5) AS p
    FROM cur
), chg AS (
    SELECT country_id, value, date,
           abs(CAST(p - value AS DOUBLE) / nullif(CAST(value + p AS DOUBLE), 0) / 2) AS raw
    FROM prev
)
SELECT country_id,
       avg(raw) FILTER (WHERE dayofweek(date) NOT IN (0, 6)) AS weekday_mean,
       avg(raw) FILTER (WHERE dayofweek(date) IN (0, 6)) AS weekend_mean,
       count(raw) FILTER (WHERE dayofweek(date) NOT IN (0, 6)) AS weekday_rows,
       count(raw) FILTER (WHERE dayofweek(date) IN (0, 6)) AS weekend_rows
FROM chg GROUP BY country_id
