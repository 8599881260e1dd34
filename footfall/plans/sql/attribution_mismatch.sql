-- Requests whose filer differs from the log's cik field.
WITH r AS (
    SELECT company, accession, regexp_replace(log_cik, '\.0$', '') AS k FROM requests
), keyed AS (
    SELECT company, accession, CASE WHEN length(k) >= 10 THEN k ELSE lpad(k, 10, '0') END AS log_company
    FROM r WHERE regexp_full_match(k, '[0-9]+')
)
SELECT company, log_company, count(*) AS requests, count(DISTINCT accession) AS documents
FROM keyed WHERE company <> log_company GROUP BY company, log_company
