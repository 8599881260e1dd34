-- Distinct visitors per watched company and hour (exact; the sketch is exact on small groups).
SELECT hour AS date_time, company AS cik, count(DISTINCT ip) FILTER (WHERE ip <> '')::BIGINT AS unique_requests
FROM watched GROUP BY hour, company
