-- Distinct visitors per watched company and month label.
SELECT month AS date_time, company AS cik, count(DISTINCT ip) FILTER (WHERE ip <> '')::BIGINT AS unique_requests
FROM watched GROUP BY month, company
