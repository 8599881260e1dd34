-- The twenty visitor ids with the most valid requests, with their share of all valid requests.
WITH per_ip AS (
    SELECT ip, count(*) AS requests,
           count(*) FILTER (WHERE TRY_CAST(crawler AS DOUBLE) = 1.0) AS crawler_requests,
           count(DISTINCT split_part(accession, '-', 1)) AS companies
    FROM lines
    WHERE CASE WHEN regexp_full_match(date || ' ' || time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
               THEN try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') END IS NOT NULL
      AND accession IS NOT NULL AND accession <> ''
    GROUP BY ip
), total AS (SELECT sum(requests) AS n FROM per_ip)
SELECT row_number() OVER (ORDER BY requests DESC, ip)::INTEGER AS rank, ip, requests,
       round(requests / (SELECT n FROM total), 6) AS share, crawler_requests, companies
FROM per_ip ORDER BY requests DESC, ip LIMIT 20
