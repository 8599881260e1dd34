-- Hourly rows (the span is exactly 7 days) with labels in the range.
SELECT 'hourly' AS grain, hour AS date_time, company AS cik, count(DISTINCT ip) FILTER (WHERE ip <> '')::BIGINT AS unique_requests
FROM watched WHERE hour BETWEEN TIMESTAMP '2017-03-06 08:00' AND TIMESTAMP '2017-03-13 08:00'
GROUP BY hour, company
