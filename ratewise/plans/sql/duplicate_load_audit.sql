-- Runs that appended identical rows more than once.
WITH copies AS (
    SELECT country_id, value, date, run_id, loaded_at, count(*) AS n
    FROM fx_rates GROUP BY ALL
)
SELECT run_id, CAST(sum(n - 1) AS BIGINT) AS duplicate_rows, CAST(sum(n) AS BIGINT) AS rows
FROM copies GROUP BY run_id HAVING sum(n - 1) > 0
