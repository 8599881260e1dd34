-- Distinct visitors per watched company and day label.
SELECT day AS date_time, company AS cik, count(DISTINCT ip) FILTER (WHERE ip <> '')::BIGINT AS unique_requests
FROM watched GROUP BY day, company
