-- One row per (country spelling, day) of the case facts, newest load winning.
SELECT country_name, confirmed, deaths, recovered, date, run_id, loaded_at FROM covid_counts
QUALIFY row_number() OVER (PARTITION BY country_name, date
                           ORDER BY loaded_at DESC, run_id DESC, confirmed DESC NULLS LAST,
                                    deaths DESC NULLS LAST, recovered DESC NULLS LAST) = 1
