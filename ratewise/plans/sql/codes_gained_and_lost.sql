-- For every two months with rates, how many codes only the later and only the earlier one has.
WITH m AS (SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) AS month, country_id FROM fx_rates),
months AS (SELECT DISTINCT month FROM m)
SELECT a.month AS from_month, b.month AS to_month,
       (SELECT count(*) FROM m x WHERE x.month = b.month
        AND NOT EXISTS (SELECT 1 FROM m y WHERE y.month = a.month AND y.country_id = x.country_id)) AS gained,
       (SELECT count(*) FROM m x WHERE x.month = a.month
        AND NOT EXISTS (SELECT 1 FROM m y WHERE y.month = b.month AND y.country_id = x.country_id)) AS lost
FROM months a JOIN months b ON a.month < b.month
