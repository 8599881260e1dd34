-- Per document: company, exact requests and distinct visitors.
SELECT accession, company, count(*) AS requests, count(DISTINCT ip) FILTER (WHERE ip <> '')::BIGINT AS unique_requests
FROM requests GROUP BY accession, company
