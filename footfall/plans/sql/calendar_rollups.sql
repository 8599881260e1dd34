-- Distinct visitors in calendar buckets.
SELECT 'hourly' AS grain, date_trunc('hour', ts) AS date_time, company AS cik, count(DISTINCT ip) FILTER (WHERE ip <> '')::BIGINT AS unique_requests FROM watched GROUP BY 2, 3
UNION ALL
SELECT 'daily', date_trunc('day', ts), company, count(DISTINCT ip) FILTER (WHERE ip <> '')::BIGINT FROM watched GROUP BY 2, 3
UNION ALL
SELECT 'monthly', date_trunc('month', ts), company, count(DISTINCT ip) FILTER (WHERE ip <> '')::BIGINT FROM watched GROUP BY 2, 3
