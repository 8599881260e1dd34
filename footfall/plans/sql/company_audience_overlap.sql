-- Visitors shared by each pair of the demo range's top companies.
WITH daily AS (
    SELECT day AS date_time, company AS cik, count(DISTINCT ip) FILTER (WHERE ip <> '')::BIGINT AS unique_requests FROM watched GROUP BY day, company
), top AS (
    SELECT d.company_name, t.cik, t.sum_unique_requests FROM (
        SELECT cik, sum(unique_requests)::BIGINT AS sum_unique_requests FROM daily
        WHERE date_time BETWEEN TIMESTAMP '2017-06-03 08:00' AND TIMESTAMP '2017-06-16 08:00' GROUP BY cik
    ) t JOIN directory d USING (cik)
    ORDER BY sum_unique_requests DESC, cik LIMIT 10
), v AS (
    SELECT DISTINCT company AS cik, ip FROM watched
    WHERE hour BETWEEN TIMESTAMP '2017-06-03 08:00' AND TIMESTAMP '2017-06-16 08:00' AND company IN (SELECT cik FROM top) AND ip <> ''
), n AS (SELECT cik, count(*) AS u FROM v GROUP BY cik)
SELECT a.cik AS cik_a, b.cik AS cik_b, a.u AS unique_a, b.u AS unique_b,
       (SELECT count(DISTINCT ip) FROM v WHERE v.cik IN (a.cik, b.cik)) AS unique_union,
       a.u + b.u - (SELECT count(DISTINCT ip) FROM v WHERE v.cik IN (a.cik, b.cik)) AS shared
FROM n a JOIN n b ON a.cik < b.cik
