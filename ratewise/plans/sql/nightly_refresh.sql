-- Health lines of the loaded rate and case facts as of 2023-02-01.
WITH rate_good AS (
    SELECT fetch_id, feed, feed_date, fetched_at, json_extract(body, '$.rates') AS rates
    FROM rate_docs WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.rates') = 'OBJECT'
), rate_chosen AS (
    SELECT * FROM rate_good WHERE feed_date >= DATE '2022-12-01' AND feed_date < DATE '2023-02-01'
    QUALIFY row_number() OVER (PARTITION BY feed, feed_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
), feeds AS (SELECT DISTINCT feed FROM rate_docs),
grid AS (
    SELECT feed, CAST(d AS DATE) AS day
    FROM feeds, range(DATE '2022-12-01', DATE '2023-02-01', INTERVAL 1 DAY) t(d)
), stops AS (
    SELECT feed, min(day) AS first_failed FROM grid g
    WHERE NOT EXISTS (SELECT 1 FROM rate_chosen c WHERE c.feed = g.feed AND c.feed_date = g.day)
    GROUP BY feed
), rate_members AS (
    SELECT c.fetch_id, c.feed, c.feed_date, c.fetched_at, c.rates, unnest(json_keys(c.rates)) AS k
    FROM rate_chosen c LEFT JOIN stops s ON s.feed = c.feed
    WHERE s.first_failed IS NULL OR c.feed_date < s.first_failed
), rate_new AS (
    SELECT k AS country_id, CASE WHEN json_type(rates, '$."' || k || '"') NOT IN ('NULL', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN TRY_CAST(rates ->> ('$."' || k || '"') AS DECIMAL(24,12)) END AS value, feed_date AS date,
           fetch_id AS run_id, fetched_at AS loaded_at, fetch_id, feed
    FROM rate_members
),
all_rows AS (
    SELECT country_id, value, date, run_id, loaded_at FROM fx_rates
    UNION ALL SELECT country_id, value, date, run_id, loaded_at FROM rate_new
), reduced AS (
    SELECT * FROM all_rows
    QUALIFY row_number() OVER (PARTITION BY country_id, date
                               ORDER BY loaded_at DESC, run_id DESC, value DESC NULLS LAST) = 1
), rates_loaded AS (SELECT * FROM reduced),
case_good AS (
    SELECT fetch_id, feed, since, fetched_at, json_extract(body, '$.results') AS results
    FROM case_docs WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
), case_recs AS (
    SELECT fetch_id, feed, since, fetched_at, unnest(from_json(results, '["JSON"]')) AS r FROM case_good
), case_fields AS (
    SELECT fetch_id, feed, since, fetched_at,
           CASE WHEN json_type(r, '$.countryName') = 'VARCHAR' THEN r ->> '$.countryName' END AS name,
           CASE WHEN json_type(r, '$.cases') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(r ->> '$.cases' AS BIGINT) WHEN json_type(r, '$.cases') = 'VARCHAR' AND regexp_full_match(r ->> '$.cases', '-?[0-9]+') THEN TRY_CAST(r ->> '$.cases' AS BIGINT) END AS confirmed,
           CASE WHEN json_type(r, '$.deaths') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(r ->> '$.deaths' AS BIGINT) WHEN json_type(r, '$.deaths') = 'VARCHAR' AND regexp_full_match(r ->> '$.deaths', '-?[0-9]+') THEN TRY_CAST(r ->> '$.deaths' AS BIGINT) END AS deaths,
           CASE WHEN json_type(r, '$.recovered') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(r ->> '$.recovered' AS BIGINT) WHEN json_type(r, '$.recovered') = 'VARCHAR' AND regexp_full_match(r ->> '$.recovered', '-?[0-9]+') THEN TRY_CAST(r ->> '$.recovered' AS BIGINT) END AS recovered,
           CASE WHEN regexp_full_match(substr(r ->> '$.date.iso', 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(substr(r ->> '$.date.iso', 1, 10) AS DATE) END AS date
    FROM case_recs
), case_kept AS (
    SELECT fetch_id, feed, since, fetched_at, CASE WHEN name = 'Varnessé{{note|a}}' || chr(10) || '{{list|style=none' THEN 'Varnessé' ELSE name END AS country_name, confirmed, deaths, recovered, date
    FROM case_fields
    WHERE name IS NOT NULL AND name <> '' AND NOT regexp_matches(name, '^\p{Nd}')
      AND length(name) < 50 AND name <> 'Confirmed cases' AND date IS NOT NULL
),
case_all AS (
    SELECT country_name, confirmed, deaths, recovered, date, run_id, loaded_at FROM covid_counts
    UNION ALL
    SELECT country_name, confirmed, deaths, recovered, date, fetch_id, fetched_at FROM case_kept
), cases_loaded AS (
    SELECT * FROM case_all
    QUALIFY row_number() OVER (PARTITION BY country_name, date
                               ORDER BY loaded_at DESC, run_id DESC, confirmed DESC NULLS LAST,
                                        deaths DESC NULLS LAST, recovered DESC NULLS LAST) = 1
)
SELECT 'fx_rates' AS fact,
       (SELECT count(*) FROM rates_loaded) AS rows,
       (SELECT count(*) FROM range(DATE '2019-01-01', DATE '2023-02-01', INTERVAL 1 DAY) t(d)
        WHERE CAST(d AS DATE) >= (SELECT min(date) FROM rates_loaded) AND CAST(d AS DATE) < DATE '2023-02-01'
          AND CAST(d AS DATE) NOT IN (SELECT date FROM rates_loaded)) AS missing_dates,
       CASE WHEN CAST(h.total AS DOUBLE) / nullif(h.elapsed, 0)
                 BETWEEN h.recent_mean * 0.9 AND h.recent_mean * 1.1 THEN 'OK' ELSE 'WARNING' END AS rows_cnt,
       CASE WHEN h.days = h.elapsed THEN 'OK' ELSE 'WARNING' END AS days_cnt,
       (SELECT max(date) FROM rates_loaded) AS last_date
FROM (
    SELECT (SELECT count(*) FROM rates_loaded) AS total,
           (SELECT count(DISTINCT date) FROM rates_loaded) AS days,
           CAST(DATE '2023-02-01' - (SELECT min(date) FROM rates_loaded) AS INTEGER) AS elapsed,
           (SELECT avg(n) FROM (SELECT count(*) AS n FROM rates_loaded GROUP BY date ORDER BY date DESC LIMIT 30)) AS recent_mean
) h
UNION ALL
SELECT 'covid_counts' AS fact,
       (SELECT count(*) FROM cases_loaded) AS rows,
       (SELECT count(*) FROM range(DATE '2019-01-01', DATE '2023-02-01', INTERVAL 1 DAY) t(d)
        WHERE CAST(d AS DATE) >= (SELECT min(date) FROM cases_loaded) AND CAST(d AS DATE) < DATE '2023-02-01'
          AND CAST(d AS DATE) NOT IN (SELECT date FROM cases_loaded)) AS missing_dates,
       CASE WHEN CAST(h.total AS DOUBLE) / nullif(h.elapsed, 0)
                 BETWEEN h.recent_mean * 0.9 AND h.recent_mean * 1.1 THEN 'OK' ELSE 'WARNING' END AS rows_cnt,
       CASE WHEN h.days = h.elapsed THEN 'OK' ELSE 'WARNING' END AS days_cnt,
       (SELECT max(date) FROM cases_loaded) AS last_date
FROM (
    SELECT (SELECT count(*) FROM cases_loaded) AS total,
           (SELECT count(DISTINCT date) FROM cases_loaded) AS days,
           CAST(DATE '2023-02-01' - (SELECT min(date) FROM cases_loaded) AS INTEGER) AS elapsed,
           (SELECT avg(n) FROM (SELECT count(*) AS n FROM cases_loaded GROUP BY date ORDER BY date DESC LIMIT 30)) AS recent_mean
) h
