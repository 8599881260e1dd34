-- Top ten named companies of every day label.
WITH m AS (
    SELECT day AS date_time, company AS cik, count(DISTINCT ip) FILTER (WHERE ip <> '')::BIGINT AS unique_requests FROM watched GROUP BY day, company
), r AS (
    SELECT m.date_time, row_number() OVER (PARTITION BY m.date_time ORDER BY unique_requests DESC, m.cik)::INTEGER AS rank,
           d.company_name, m.cik, unique_requests
    FROM m JOIN directory d USING (cik)
)
SELECT * FROM r WHERE rank <= 10
