-- Every distinct string name of good case fetches, with its screening verdict.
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
),
names AS (SELECT name AS raw_name, count(*) AS records FROM case_fields WHERE name IS NOT NULL GROUP BY 1),
screened AS (
    SELECT raw_name, records,
           CASE WHEN raw_name = '' THEN 'empty'
                WHEN regexp_matches(raw_name, '^\p{Nd}') THEN 'digit'
                WHEN length(raw_name) >= 50 THEN 'too_long'
                WHEN raw_name = 'Confirmed cases' THEN 'confirmed_cases' END AS reason
    FROM names
)
SELECT raw_name, reason IS NULL AS kept,
       CASE WHEN reason IS NULL THEN (CASE WHEN raw_name = 'Varnessé{{note|a}}' || chr(10) || '{{list|style=none'
                                           THEN 'Varnessé' ELSE raw_name END) END AS clean_name,
       reason, records
FROM screened
