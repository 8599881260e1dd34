-- Daily counts of the demo range's top companies (span over 7 days).
WITH daily AS (
    SELECT day AS date_time, company AS cik, count(DISTINCT ip) FILTER (WHERE ip <> '')::BIGINT AS unique_requests FROM watched GROUP BY day, company
), top AS (
    SELECT d.company_name, t.cik, t.sum_unique_requests FROM (
        SELECT cik, sum(unique_requests)::BIGINT AS sum_unique_requests FROM daily
        WHERE date_time BETWEEN TIMESTAMP '2017-06-03 08:00' AND TIMESTAMP '2017-06-16 08:00' GROUP BY cik
    ) t JOIN directory d USING (cik)
    ORDER BY sum_unique_requests DESC, cik LIMIT 10
)
SELECT cik, date_time, unique_requests FROM daily
WHERE cik IN (SELECT cik FROM top) AND date_time BETWEEN TIMESTAMP '2017-06-03 08:00' AND TIMESTAMP '2017-06-16 08:00'
