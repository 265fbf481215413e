-- Active case counts of the country matching 'Varnessé' on its 30 latest dates.
WITH cc AS (
    SELECT country_name, confirmed, deaths, recovered, date, run_id, loaded_at
    FROM covid_counts
    QUALIFY row_number() OVER (PARTITION BY country_name, date
                               ORDER BY loaded_at DESC, run_id DESC, confirmed DESC NULLS LAST,
                                        deaths DESC NULLS LAST, recovered DESC NULLS LAST) = 1
),
rows AS (SELECT * FROM cc WHERE replace(strip_accents(lower(rtrim(country_name, ' '))), 'ø', 'o') = replace(strip_accents(lower(rtrim('Varnessé', ' '))), 'ø', 'o')),
days AS (SELECT DISTINCT date FROM rows ORDER BY date DESC LIMIT 30)
SELECT CAST(confirmed - deaths - recovered AS BIGINT) AS value, date
FROM rows WHERE date IN (SELECT date FROM days)
