-- Every current rate with the same-day active cases of every matching country.
WITH cur AS (
    SELECT country_id, value, date, run_id, loaded_at
    FROM fx_rates
    QUALIFY row_number() OVER (PARTITION BY country_id, date
                               ORDER BY loaded_at DESC, run_id DESC, value DESC NULLS LAST) = 1
), cc AS (
    SELECT country_name, confirmed, deaths, recovered, date, run_id, loaded_at
    FROM covid_counts
    QUALIFY row_number() OVER (PARTITION BY country_name, date
                               ORDER BY loaded_at DESC, run_id DESC, confirmed DESC NULLS LAST,
                                        deaths DESC NULLS LAST, recovered DESC NULLS LAST) = 1
)
SELECT r.country_id, r.value, r.date,
       CAST(c.confirmed - c.deaths - c.recovered AS BIGINT) AS active_cases
FROM cur r
LEFT JOIN currency_dim d ON replace(strip_accents(lower(rtrim(d.cur_id, ' '))), 'ø', 'o') = replace(strip_accents(lower(rtrim(r.country_id, ' '))), 'ø', 'o')
LEFT JOIN cc c ON replace(strip_accents(lower(rtrim(c.country_name, ' '))), 'ø', 'o') = replace(strip_accents(lower(rtrim(d.country, ' '))), 'ø', 'o') AND c.date = r.date
