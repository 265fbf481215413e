-- Fact code groups (by match form) that no dimension code matches, least spelling each.
SELECT min(country_id) AS cur_id, CAST(NULL AS VARCHAR) AS country
FROM fx_rates
WHERE country_id IS NOT NULL
  AND replace(strip_accents(lower(rtrim(country_id, ' '))), 'ø', 'o') NOT IN (SELECT replace(strip_accents(lower(rtrim(cur_id, ' '))), 'ø', 'o') FROM currency_dim WHERE cur_id IS NOT NULL)
GROUP BY replace(strip_accents(lower(rtrim(country_id, ' '))), 'ø', 'o')
