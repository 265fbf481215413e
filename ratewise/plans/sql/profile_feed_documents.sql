-- Every path and JSON type in the good-status documents of both feeds, with its uses.
WITH docs AS (
    SELECT 'rate_docs' AS source, fetch_id, fetched_at, body FROM rate_docs WHERE status = 200 AND json_valid(body)
    UNION ALL
    SELECT 'case_docs', fetch_id, fetched_at, body FROM case_docs WHERE status = 200 AND json_valid(body)
), fields AS (
    SELECT d.source, d.fetch_id, d.fetched_at, t.type,
           replace(regexp_replace(regexp_replace(regexp_replace(t.fullkey, '\[\d+\]', '.[]', 'g'),
                                                 '^\$\.rates\.("[^"]*"|[^.]+)', '$.rates.*'), '^\$\.', ''), '"', '') AS path
    FROM docs d, json_tree(d.body) t
    WHERE json_type(d.body) = 'OBJECT' AND t.fullkey <> '$'
)
SELECT source, path,
       CASE WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type)
            WHEN type = 'VARCHAR' THEN 'string' ELSE 'number' END AS type,
       count(*) AS occurrences, count(DISTINCT fetch_id) AS documents,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM fields GROUP BY ALL
