-- Shortlist 20 by summed hourly score, rank the shortlist by distinct visitors over the range.
WITH hourly AS (
    SELECT hour AS date_time, company AS cik, count(DISTINCT ip) FILTER (WHERE ip <> '')::BIGINT AS unique_requests FROM watched GROUP BY hour, company
), short AS (
    SELECT t.cik FROM (
        SELECT cik, sum(unique_requests) AS s FROM hourly WHERE date_time BETWEEN TIMESTAMP '2017-06-03 08:00' AND TIMESTAMP '2017-06-16 08:00' GROUP BY cik
    ) t JOIN directory d USING (cik)
    ORDER BY s DESC, cik LIMIT 20
), u AS (
    SELECT company AS cik, count(DISTINCT ip) FILTER (WHERE ip <> '')::BIGINT AS unique_requests FROM watched
    WHERE hour BETWEEN TIMESTAMP '2017-06-03 08:00' AND TIMESTAMP '2017-06-16 08:00' AND company IN (SELECT cik FROM short) GROUP BY company
)
SELECT row_number() OVER (ORDER BY unique_requests DESC, cik)::INTEGER AS rank, cik, unique_requests
FROM u ORDER BY unique_requests DESC, cik LIMIT 10
