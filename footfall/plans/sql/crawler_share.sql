-- Per watched company and day label: requests and distinct visitors, all and without crawler-flagged requests.
WITH c AS (
    SELECT ip, crawler, accession, split_part(accession, '-', 1) AS company,
           CASE WHEN regexp_full_match(date || ' ' || time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM lines
), v AS (
    SELECT *, coalesce(TRY_CAST(crawler AS DOUBLE) = 1.0, false) AS is_crawler,
           date_trunc('day', date_trunc('hour', ts + INTERVAL 30 MINUTE) + INTERVAL 12 HOUR) AS day
    FROM c
    WHERE ts IS NOT NULL AND accession IS NOT NULL AND accession <> '' AND company IN (SELECT cik FROM watch)
)
SELECT day AS date_time, company AS cik, count(*) AS requests,
       count(*) FILTER (WHERE is_crawler) AS crawler_requests,
       count(DISTINCT ip) FILTER (WHERE ip <> '')::BIGINT AS unique_requests,
       count(DISTINCT ip) FILTER (WHERE ip <> '' AND NOT is_crawler)::BIGINT AS human_unique_requests
FROM v GROUP BY day, company
