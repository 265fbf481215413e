-- Rate URLs per feed and day of [2022-12-01, 2023-02-01) and filtered case URLs per feed and start date.
SELECT 'rate' AS kind, feed, CAST(d AS DATE) AS day,
       'https://rates.example.invalid/' || feed || '/' || strftime(CAST(d AS DATE), '%Y-%m-%d') || '.json' AS url
FROM (SELECT DISTINCT feed FROM rate_docs), range(DATE '2022-12-01', DATE '2023-02-01', INTERVAL 1 DAY) t(d)
UNION ALL
SELECT 'case', feed, since,
       'https://cases.example.invalid/classes/Daily?feed=' || feed || '&where='
       || replace(url_encode('{"date": {"$gte": {"__type": "Date", "iso": "' || strftime(since, '%Y-%m-%d')
                             || 'T00:00:00.000"}}}'), '%20', '+')
FROM (SELECT DISTINCT feed, since FROM case_docs)
