-- The dimension after appending unseen fact codes, then unseen case countries.
WITH mf_dim AS (
    SELECT replace(strip_accents(lower(rtrim(cur_id, ' '))), 'ø', 'o') AS code,
           replace(strip_accents(lower(rtrim(country, ' '))), 'ø', 'o') AS name
    FROM currency_dim
), codes AS (
    SELECT min(country_id) AS cur_id, CAST(NULL AS VARCHAR) AS country FROM fx_rates
    WHERE country_id IS NOT NULL
      AND replace(strip_accents(lower(rtrim(country_id, ' '))), 'ø', 'o') NOT IN
          (SELECT code FROM mf_dim WHERE code IS NOT NULL)
    GROUP BY replace(strip_accents(lower(rtrim(country_id, ' '))), 'ø', 'o')
), countries AS (
    SELECT CAST(NULL AS VARCHAR) AS cur_id, min(country_name) AS country FROM covid_counts
    WHERE country_name IS NOT NULL
      AND replace(strip_accents(lower(rtrim(country_name, ' '))), 'ø', 'o') NOT IN
          (SELECT name FROM mf_dim WHERE name IS NOT NULL)
    GROUP BY replace(strip_accents(lower(rtrim(country_name, ' '))), 'ø', 'o')
)
SELECT cur_id, country FROM currency_dim
UNION ALL SELECT cur_id, country FROM codes
UNION ALL SELECT cur_id, country FROM countries
