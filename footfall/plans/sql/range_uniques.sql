-- Distinct visitors per company over the range, each visitor once.
SELECT company AS cik, count(DISTINCT ip) FILTER (WHERE ip <> '')::BIGINT AS unique_requests
FROM watched WHERE hour BETWEEN TIMESTAMP '2017-06-03 08:00' AND TIMESTAMP '2017-06-16 08:00'
GROUP BY company
