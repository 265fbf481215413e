-- Code forms tied to several country forms, and country forms tied to several code forms.
WITH both_sides AS (
    SELECT replace(strip_accents(lower(rtrim(cur_id, ' '))), 'ø', 'o') AS code, replace(strip_accents(lower(rtrim(country, ' '))), 'ø', 'o') AS name FROM currency_dim
    WHERE cur_id IS NOT NULL AND country IS NOT NULL
)
SELECT 'code' AS kind, code AS match_form, count(DISTINCT name) AS partners, count(*) AS rows
FROM both_sides GROUP BY code HAVING count(DISTINCT name) >= 2
UNION ALL
SELECT 'country', name, count(DISTINCT code), count(*)
FROM both_sides GROUP BY name HAVING count(DISTINCT code) >= 2
