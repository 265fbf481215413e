-- Case facts after loading every kept record of every good case fetch, newest load winning.
WITH case_good AS (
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
all_rows AS (
    SELECT country_name, confirmed, deaths, recovered, date, run_id, loaded_at FROM covid_counts
    UNION ALL
    SELECT country_name, confirmed, deaths, recovered, date, fetch_id, fetched_at FROM case_kept
), reduced AS (
    SELECT * FROM all_rows
    QUALIFY row_number() OVER (PARTITION BY country_name, date
                               ORDER BY loaded_at DESC, run_id DESC, confirmed DESC NULLS LAST,
                                        deaths DESC NULLS LAST, recovered DESC NULLS LAST) = 1
)
SELECT country_name, confirmed, deaths, recovered, date, loaded_at FROM reduced
