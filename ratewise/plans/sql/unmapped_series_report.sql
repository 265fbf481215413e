-- Fact codes that no dimension row maps to a non-null country, with volume and date range.
SELECT country_id, count(*) AS rows, min(date) AS first_date, max(date) AS last_date
FROM fx_rates
WHERE replace(strip_accents(lower(rtrim(country_id, ' '))), 'ø', 'o') NOT IN (
    SELECT replace(strip_accents(lower(rtrim(cur_id, ' '))), 'ø', 'o') FROM currency_dim WHERE cur_id IS NOT NULL AND country IS NOT NULL)
GROUP BY country_id
