-- Range scores of named companies.
SELECT d.company_name, t.cik, t.sum_unique_requests FROM (
    SELECT cik, sum(u)::BIGINT AS sum_unique_requests FROM (
        SELECT day, company AS cik, count(DISTINCT ip) FILTER (WHERE ip <> '') AS u
        FROM watched WHERE day BETWEEN TIMESTAMP '2017-06-03 08:00' AND TIMESTAMP '2017-06-16 08:00'
        GROUP BY day, company
    ) GROUP BY cik
) t JOIN directory d USING (cik)
