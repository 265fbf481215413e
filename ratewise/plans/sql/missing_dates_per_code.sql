-- Per code, the days inside its own first-to-last span with no row.
WITH spans AS (SELECT country_id, min(date) AS lo, max(date) AS hi FROM fx_rates GROUP BY 1),
grid AS (
    SELECT country_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date
    FROM spans
)
SELECT country_id, date FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM fx_rates f WHERE f.country_id = g.country_id AND f.date = g.date)
