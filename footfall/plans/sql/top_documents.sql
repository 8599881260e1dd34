-- The twenty documents with the most distinct visitors, with their company's name.
WITH docs AS (
    SELECT accession, company, count(*) AS requests, count(DISTINCT ip) FILTER (WHERE ip <> '')::BIGINT AS unique_requests FROM requests GROUP BY accession, company
), top AS (
    SELECT row_number() OVER (ORDER BY unique_requests DESC, accession)::INTEGER AS rank, *
    FROM docs ORDER BY unique_requests DESC, accession LIMIT 20
)
SELECT t.rank, t.accession, t.company, d.company_name, t.requests, t.unique_requests
FROM top t LEFT JOIN directory d ON d.cik = t.company
