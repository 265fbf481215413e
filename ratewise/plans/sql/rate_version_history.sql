-- Every value of a code's rate for a day, with the load times between which it stood.
WITH loads AS (
    SELECT country_id, date, value, loaded_at FROM fx_rates
    QUALIFY row_number() OVER (PARTITION BY country_id, date, loaded_at
                               ORDER BY run_id DESC, value DESC NULLS LAST) = 1
), marked AS (
    SELECT *, row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w AS begins
    FROM loads WINDOW w AS (PARTITION BY country_id, date ORDER BY loaded_at)
)
SELECT country_id, date, CAST(row_number() OVER w AS INTEGER) AS version, value,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM marked WHERE begins WINDOW w AS (PARTITION BY country_id, date ORDER BY loaded_at)
