-- Named companies with the most distinct visitors over the range.
WITH u AS (
    SELECT company AS cik, count(DISTINCT ip) FILTER (WHERE ip <> '')::BIGINT AS unique_requests FROM watched WHERE hour BETWEEN TIMESTAMP '2017-06-03 08:00' AND TIMESTAMP '2017-06-16 08:00' GROUP BY company
)
SELECT row_number() OVER (ORDER BY unique_requests DESC, cik)::INTEGER AS rank, d.company_name, u.cik, unique_requests
FROM u JOIN directory d USING (cik) ORDER BY unique_requests DESC, u.cik LIMIT 10
