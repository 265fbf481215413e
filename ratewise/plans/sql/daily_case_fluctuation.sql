-- Daily change of confirmed cases against each country's previous report, ranked per date.
WITH cc AS (
    SELECT country_name, confirmed, deaths, recovered, date, run_id, loaded_at
    FROM covid_counts
    QUALIFY row_number() OVER (PARTITION BY country_name, date
                               ORDER BY loaded_at DESC, run_id DESC, confirmed DESC NULLS LAST,
                                        deaths DESC NULLS LAST, recovered DESC NULLS LAST) = 1
),
prev AS (
    SELECT country_name, confirmed, date,
           lag(confirmed) OVER (PARTITION BY country_name ORDER BY date) AS p
    FROM cc
), chg AS (
    SELECT country_name, date,
           abs(CAST(p - confirmed AS DOUBLE) / nullif(CAST(confirmed + p AS DOUBLE), 0) / 2) AS raw
    FROM prev
)
SELECT country_name, round(raw, 6) AS delta_coef, date,
       CAST(dense_rank() OVER (PARTITION BY date ORDER BY raw ASC NULLS FIRST) AS INTEGER) AS place
FROM chg
