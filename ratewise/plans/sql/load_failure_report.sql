-- One row per rate or case fetch with a problem: failed fetch, unparseable body or rejected records.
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
case_rejected AS (
    SELECT fetch_id, count(*) FILTER (WHERE name IS NULL OR name = '' OR regexp_matches(name, '^\p{Nd}') OR length(name) >= 50 OR name = 'Confirmed cases' OR date IS NULL) AS rejected FROM case_fields GROUP BY fetch_id
), rate_part AS (
    SELECT fetch_id, feed, feed_date AS day,
           CASE WHEN status IS DISTINCT FROM 200 OR body IS NULL THEN 'fetch'
                WHEN NOT coalesce(CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.rates') = 'OBJECT' END, false) THEN 'parse' END AS stage,
           CAST(0 AS BIGINT) AS rejected,
           CASE WHEN status IS DISTINCT FROM 200 OR body IS NULL THEN CASE WHEN body IS NULL THEN 'status ' || coalesce(CAST(status AS VARCHAR), 'none') || ', no body' ELSE 'status ' || coalesce(CAST(status AS VARCHAR), 'none') || ': ' || body END
                ELSE 'body is not a JSON object with a rates object' END AS message
    FROM rate_docs
), case_part AS (
    SELECT d.fetch_id, d.feed, d.since AS day,
           CASE WHEN d.status IS DISTINCT FROM 200 OR d.body IS NULL THEN 'fetch'
                WHEN NOT coalesce(CASE WHEN d.status = 200 AND d.body IS NOT NULL AND json_valid(d.body) THEN json_type(d.body) = 'OBJECT' AND json_type(d.body, '$.results') = 'ARRAY' END, false) THEN 'parse'
                WHEN coalesce(r.rejected, 0) > 0 THEN 'record' END AS stage,
           CAST(CASE WHEN coalesce(CASE WHEN d.status = 200 AND d.body IS NOT NULL AND json_valid(d.body) THEN json_type(d.body) = 'OBJECT' AND json_type(d.body, '$.results') = 'ARRAY' END, false)
                     THEN coalesce(r.rejected, 0) ELSE 0 END AS BIGINT) AS rejected,
           CASE WHEN d.status IS DISTINCT FROM 200 OR d.body IS NULL THEN CASE WHEN d.body IS NULL THEN 'status ' || coalesce(CAST(d.status AS VARCHAR), 'none') || ', no body' ELSE 'status ' || coalesce(CAST(d.status AS VARCHAR), 'none') || ': ' || d.body END
                WHEN NOT coalesce(CASE WHEN d.status = 200 AND d.body IS NOT NULL AND json_valid(d.body) THEN json_type(d.body) = 'OBJECT' AND json_type(d.body, '$.results') = 'ARRAY' END, false)
                     THEN 'body is not a JSON object with a results array'
                ELSE CAST(coalesce(r.rejected, 0) AS VARCHAR) || ' records rejected by name or date' END AS message
    FROM case_docs d LEFT JOIN case_rejected r ON r.fetch_id = d.fetch_id
)
SELECT fetch_id, feed, day, stage, rejected, message FROM rate_part WHERE stage IS NOT NULL
UNION ALL
SELECT fetch_id, feed, day, stage, rejected, message FROM case_part WHERE stage IS NOT NULL
