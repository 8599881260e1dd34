-- Site-wide bytes and distinct visitors per hour.
SELECT hour AS date_time, sum(size) AS size, count(DISTINCT ip) FILTER (WHERE ip <> '')::BIGINT AS unique_requests
FROM bucketed GROUP BY hour
