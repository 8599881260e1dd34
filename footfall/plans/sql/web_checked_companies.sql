-- Ticked companies of every web-form request.
WITH e AS (
    SELECT request_id, regexp_replace(unnest("check"), '^\s+|\s+$', '', 'g') AS entry FROM ui_requests
), m AS (
    SELECT request_id,
           regexp_extract(entry, '^\(\s*''(\d{10})''\s*,\s*(\d+)\s*,\s*(''(.*)''|"(.*)")\s*\)$', ['cik', 'pos', 'q', 'n1', 'n2']) AS g
    FROM e
    WHERE regexp_full_match(entry, '\(\s*''(\d{10})''\s*,\s*(\d+)\s*,\s*(''(.*)''|"(.*)")\s*\)')
)
SELECT request_id, g.pos::INTEGER AS position, g.cik AS cik,
       CASE WHEN starts_with(g.q, '"') THEN g.n2 ELSE g.n1 END AS company_name
FROM m
