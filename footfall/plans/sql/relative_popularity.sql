-- Series of the top companies scaled by their shared peak; epoch milliseconds read as UTC.
WITH daily AS (
    SELECT day AS date_time, company AS cik, count(DISTINCT ip) FILTER (WHERE ip <> '')::BIGINT AS unique_requests FROM watched GROUP BY day, company
), top AS (
    SELECT d.company_name, t.cik, t.sum_unique_requests FROM (
        SELECT cik, sum(unique_requests)::BIGINT AS sum_unique_requests FROM daily
        WHERE date_time BETWEEN TIMESTAMP '2017-06-03 08:00' AND TIMESTAMP '2017-06-16 08:00' GROUP BY cik
    ) t JOIN directory d USING (cik)
    ORDER BY sum_unique_requests DESC, cik LIMIT 10
), pts AS (
    SELECT cik, date_time, unique_requests FROM daily
    WHERE cik IN (SELECT cik FROM top) AND date_time BETWEEN TIMESTAMP '2017-06-03 08:00' AND TIMESTAMP '2017-06-16 08:00'
), peak AS (SELECT coalesce(max(unique_requests), 1) AS p FROM pts)
SELECT t.cik, t.company_name,
       coalesce(list({'epoch_ms': (epoch(p.date_time) * 1000)::BIGINT, 'value': p.unique_requests / (SELECT p FROM peak)} ORDER BY p.date_time)
                FILTER (WHERE p.date_time IS NOT NULL), []) AS data
FROM top t LEFT JOIN pts p USING (cik)
GROUP BY t.cik, t.company_name
