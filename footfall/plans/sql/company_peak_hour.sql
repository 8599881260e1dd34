-- Each watched company's hour with the most distinct visitors, earliest on ties.
WITH h AS (
    SELECT hour AS date_time, company AS cik, count(DISTINCT ip) FILTER (WHERE ip <> '')::BIGINT AS u FROM watched GROUP BY hour, company
)
SELECT cik, arg_min(date_time, (-u, date_time)) AS peak_hour, max(u) AS peak_unique_requests, count(*) AS active_hours
FROM h GROUP BY cik
