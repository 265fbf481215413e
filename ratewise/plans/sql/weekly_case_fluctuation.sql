-- Weekly spread over mean of confirmed cases per country spelling and week (years merged).
WITH cc AS (
    SELECT country_name, confirmed, deaths, recovered, date, run_id, loaded_at
    FROM covid_counts
    QUALIFY row_number() OVER (PARTITION BY country_name, date
                               ORDER BY loaded_at DESC, run_id DESC, confirmed DESC NULLS LAST,
                                        deaths DESC NULLS LAST, recovered DESC NULLS LAST) = 1
),
g AS (
    SELECT country_name, CAST(strftime(date, '%U') AS INTEGER) AS week_num,
           CAST(max(confirmed) - min(confirmed) AS DOUBLE)
             / nullif(CAST(sum(confirmed) AS DOUBLE) / count(confirmed), 0) AS delta_coef
    FROM cc GROUP BY 1, 2
)
SELECT country_name, delta_coef, week_num,
       CAST(dense_rank() OVER (PARTITION BY week_num ORDER BY delta_coef ASC NULLS FIRST) AS INTEGER) AS place
FROM g
