-- Per requested day: rates members and good fetches over all good rate fetches.
SELECT feed_date, CAST(sum(len(json_keys(body, '$.rates'))) AS BIGINT) AS entries,
       CAST(count(*) AS BIGINT) AS fetches
FROM rate_docs WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.rates') = 'OBJECT'
GROUP BY feed_date HAVING sum(len(json_keys(body, '$.rates'))) > 0
