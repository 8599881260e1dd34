-- Hourly rows of the 20-company shortlist (summed hourly score, named companies).
WITH hourly AS (
    SELECT hour AS date_time, company AS cik, count(DISTINCT ip) FILTER (WHERE ip <> '')::BIGINT AS unique_requests FROM watched GROUP BY hour, company
), short AS (
    SELECT t.cik FROM (
        SELECT cik, sum(unique_requests) AS s FROM hourly WHERE date_time BETWEEN TIMESTAMP '2017-03-06 08:00' AND TIMESTAMP '2017-03-13 08:00' GROUP BY cik
    ) t JOIN directory d USING (cik)
    ORDER BY s DESC, cik LIMIT 20
)
SELECT date_time, cik, unique_requests FROM hourly
WHERE cik IN (SELECT cik FROM short) AND date_time BETWEEN TIMESTAMP '2017-03-06 08:00' AND TIMESTAMP '2017-03-13 08:00'
