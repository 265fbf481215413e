-- Day-over-day new confirmed cases and deaths per country spelling.
WITH cc AS (
    SELECT country_name, confirmed, deaths, recovered, date, run_id, loaded_at
    FROM covid_counts
    QUALIFY row_number() OVER (PARTITION BY country_name, date
                               ORDER BY loaded_at DESC, run_id DESC, confirmed DESC NULLS LAST,
                                        deaths DESC NULLS LAST, recovered DESC NULLS LAST) = 1
)
SELECT country_name, date,
       confirmed - lag(confirmed) OVER (PARTITION BY country_name ORDER BY date) AS new_confirmed,
       deaths - lag(deaths) OVER (PARTITION BY country_name ORDER BY date) AS new_deaths
FROM cc
