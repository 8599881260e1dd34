-- Hourly distinct visitors attributing each request by the log's cik field.
WITH r AS (
    SELECT hour, ip, regexp_replace(log_cik, '\.0$', '') AS k FROM bucketed
), keyed AS (
    SELECT hour, ip, CASE WHEN length(k) >= 10 THEN k ELSE lpad(k, 10, '0') END AS cik
    FROM r WHERE regexp_full_match(k, '[0-9]+')
)
SELECT hour AS date_time, cik, count(DISTINCT ip) FILTER (WHERE ip <> '')::BIGINT AS unique_requests
FROM keyed WHERE cik IN (SELECT cik FROM watch) GROUP BY hour, cik
