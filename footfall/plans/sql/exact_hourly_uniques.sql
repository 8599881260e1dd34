-- Exact distinct visitors and requests per watched company and hour.
SELECT hour AS date_time, company AS cik, count(DISTINCT ip) AS unique_requests, count(*) AS requests
FROM watched GROUP BY hour, company
