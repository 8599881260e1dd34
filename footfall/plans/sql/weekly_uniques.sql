-- Distinct visitors per watched company and week (Monday of the day label), with the previous week.
WITH w AS (
    SELECT date_trunc('week', day) AS week, company AS cik, count(DISTINCT ip) FILTER (WHERE ip <> '')::BIGINT AS unique_requests
    FROM watched GROUP BY 1, 2
)
SELECT a.week, a.cik, a.unique_requests, b.unique_requests AS previous
FROM w a LEFT JOIN w b ON b.cik = a.cik AND b.week = a.week - INTERVAL 7 DAY
