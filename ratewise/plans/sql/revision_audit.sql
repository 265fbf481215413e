-- (code, day) pairs loaded with two or more distinct non-null values.
SELECT country_id, date, count(*) AS loads, count(DISTINCT value) AS distinct_values,
       min(value) AS min_value, max(value) AS max_value,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM fx_rates GROUP BY 1, 2 HAVING count(DISTINCT value) >= 2
