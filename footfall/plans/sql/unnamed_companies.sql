-- Watched companies with traffic and no directory name.
SELECT company AS cik, count(*) AS requests, count(DISTINCT ip) AS unique_requests
FROM watched WHERE company NOT IN (SELECT cik FROM directory) GROUP BY company
