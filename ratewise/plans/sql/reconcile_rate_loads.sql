-- One row per (code, day) of the rate facts, newest load winning.
SELECT country_id, value, date, run_id, loaded_at FROM fx_rates
QUALIFY row_number() OVER (PARTITION BY country_id, date
                           ORDER BY loaded_at DESC, run_id DESC, value DESC NULLS LAST) = 1
