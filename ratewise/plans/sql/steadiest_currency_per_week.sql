-- Per week number, the codes with the least non-null weekly coefficient and their countries.
WITH cur AS (
    SELECT country_id, value, date, run_id, loaded_at
    FROM fx_rates
    QUALIFY row_number() OVER (PARTITION BY country_id, date
                               ORDER BY loaded_at DESC, run_id DESC, value DESC NULLS LAST) = 1
),
g AS (
    SELECT country_id, CAST(strftime(date, '%U') AS INTEGER) AS week_num,
           CAST(max(value) - min(value) AS DOUBLE)
             / nullif(CAST(sum(value) AS DOUBLE) / count(value), 0) AS delta_coef
    FROM cur GROUP BY 1, 2
), kept AS (
    SELECT * FROM g
    WHERE delta_coef = (SELECT min(delta_coef) FROM g g2 WHERE g2.week_num = g.week_num)
), countries AS (
    SELECT DISTINCT replace(strip_accents(lower(rtrim(cur_id, ' '))), 'ø', 'o') AS code, country FROM currency_dim
    WHERE country IS NOT NULL AND cur_id IS NOT NULL
)
SELECT k.week_num, k.country_id, c.country, k.delta_coef
FROM kept k LEFT JOIN countries c ON c.code = replace(strip_accents(lower(rtrim(k.country_id, ' '))), 'ø', 'o')
