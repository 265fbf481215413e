-- Case country groups (by match form) that no dimension country matches, least spelling each.
SELECT CAST(NULL AS VARCHAR) AS cur_id, min(country_name) AS country
FROM covid_counts
WHERE country_name IS NOT NULL
  AND replace(strip_accents(lower(rtrim(country_name, ' '))), 'ø', 'o') NOT IN (SELECT replace(strip_accents(lower(rtrim(country, ' '))), 'ø', 'o') FROM currency_dim WHERE country IS NOT NULL)
GROUP BY replace(strip_accents(lower(rtrim(country_name, ' '))), 'ø', 'o')
