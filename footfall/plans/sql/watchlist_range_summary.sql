-- Every watched company: ticker, names, requests, summed daily score and distinct visitors in the range.
WITH req AS (
    SELECT company AS cik, count(*) AS requests, count(DISTINCT ip) FILTER (WHERE ip <> '')::BIGINT AS unique_requests
    FROM watched WHERE hour BETWEEN TIMESTAMP '2017-06-03 08:00' AND TIMESTAMP '2017-06-16 08:00' GROUP BY company
), score AS (
    SELECT cik, sum(u)::BIGINT AS score FROM (
        SELECT day, company AS cik, count(DISTINCT ip) FILTER (WHERE ip <> '') AS u FROM watched WHERE day BETWEEN TIMESTAMP '2017-06-03 08:00' AND TIMESTAMP '2017-06-16 08:00' GROUP BY day, company
    ) GROUP BY cik
)
SELECT w.cik, w.ticker, w.name, d.company_name,
       coalesce(r.requests, 0)::BIGINT AS requests, coalesce(s.score, 0)::BIGINT AS score,
       coalesce(r.unique_requests, 0)::BIGINT AS unique_requests
FROM watch w LEFT JOIN directory d USING (cik) LEFT JOIN req r USING (cik) LEFT JOIN score s USING (cik)
