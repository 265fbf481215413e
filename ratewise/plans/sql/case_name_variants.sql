-- Country spellings that share a match form with another spelling, with their row counts.
WITH s AS (
    SELECT country_name, replace(strip_accents(lower(rtrim(country_name, ' '))), 'ø', 'o') AS match_form, count(*) AS rows
    FROM covid_counts WHERE country_name IS NOT NULL GROUP BY 1, 2
)
SELECT match_form, country_name, rows FROM s
WHERE match_form IN (SELECT match_form FROM s GROUP BY 1 HAVING count(*) >= 2)
