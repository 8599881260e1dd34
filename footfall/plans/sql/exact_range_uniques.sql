-- Exact distinct visitors and requests per watched company over the range.
SELECT company AS cik, count(DISTINCT ip) AS unique_requests, count(*) AS requests
FROM watched WHERE hour BETWEEN TIMESTAMP '2017-06-03 08:00' AND TIMESTAMP '2017-06-16 08:00'
GROUP BY company
