-- Every current rate with the latest active cases of a matching country, at most 7 days old.
WITH cur AS (
    SELECT country_id, value, date FROM fx_rates
    QUALIFY row_number() OVER (PARTITION BY country_id, date
                               ORDER BY loaded_at DESC, run_id DESC, value DESC NULLS LAST) = 1
), cc AS (
    SELECT replace(strip_accents(lower(rtrim(country_name, ' '))), 'ø', 'o') AS form, date,
           CAST(confirmed - deaths - recovered AS BIGINT) AS active
    FROM covid_counts
    QUALIFY row_number() OVER (PARTITION BY country_name, date
                               ORDER BY loaded_at DESC, run_id DESC, confirmed DESC NULLS LAST,
                                        deaths DESC NULLS LAST, recovered DESC NULLS LAST) = 1
), dim AS (
    SELECT replace(strip_accents(lower(rtrim(cur_id, ' '))), 'ø', 'o') AS code,
           replace(strip_accents(lower(rtrim(country, ' '))), 'ø', 'o') AS form
    FROM currency_dim
)
SELECT r.country_id, r.date, any_value(r.value) AS value,
       arg_max(c.active, struct_pack(day := c.date, active := c.active)) FILTER (c.date IS NOT NULL) AS active_cases,
       max(c.date) AS reported_on
FROM cur r
LEFT JOIN dim d ON d.code = replace(strip_accents(lower(rtrim(r.country_id, ' '))), 'ø', 'o')
LEFT JOIN cc c ON c.form = d.form AND c.active IS NOT NULL AND c.date BETWEEN r.date - 7 AND r.date
GROUP BY r.country_id, r.date
