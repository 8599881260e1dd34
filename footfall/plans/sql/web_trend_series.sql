WITH p AS (
    SELECT request_id, regexp_replace(date_time_range, '^\s+|\s+$', '', 'g') AS t FROM ui_requests
), b AS (
    SELECT request_id,
           CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2} - [0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
                THEN try_strptime(substr(t, 1, 16), '%Y-%m-%d %H:%M') END AS s,
           CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2} - [0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
                THEN try_strptime(substr(t, 20, 16), '%Y-%m-%d %H:%M') END AS e
    FROM p
), valid AS (
    SELECT request_id, s, e, CASE WHEN e - s > INTERVAL 7 DAY THEN 'daily' ELSE 'hourly' END AS grain
    FROM b WHERE s IS NOT NULL AND e IS NOT NULL AND e >= s
), rows AS (
    SELECT 'hourly' AS grain, hour AS date_time, company AS cik, count(DISTINCT ip) FILTER (WHERE ip <> '')::BIGINT AS u FROM watched GROUP BY hour, company
    UNION ALL SELECT 'daily', day, company, count(DISTINCT ip) FILTER (WHERE ip <> '')::BIGINT FROM watched GROUP BY day, company
), e AS (
    SELECT request_id, regexp_replace(unnest("check"), '^\s+|\s+$', '', 'g') AS entry FROM ui_requests
), m AS (
    SELECT request_id,
           regexp_extract(entry, '^\(\s*''(\d{10})''\s*,\s*(\d+)\s*,\s*(''(.*)''|"(.*)")\s*\)$', ['cik', 'pos', 'q', 'n1', 'n2']) AS g
    FROM e
    WHERE regexp_full_match(entry, '\(\s*''(\d{10})''\s*,\s*(\d+)\s*,\s*(''(.*)''|"(.*)")\s*\)')
), ticked AS (
    SELECT request_id, g.cik AS cik, arg_min(CASE WHEN starts_with(g.q, '"') THEN g.n2 ELSE g.n1 END, g.pos::INTEGER) AS company_name
    FROM m WHERE request_id IN (SELECT request_id FROM valid) GROUP BY request_id, g.cik
), pts AS (
    SELECT t.request_id, t.cik, r.date_time, r.u
    FROM ticked t JOIN valid v USING (request_id)
    JOIN rows r ON r.cik = t.cik AND r.grain = v.grain AND r.date_time BETWEEN v.s AND v.e
), peak AS (SELECT request_id, max(u) AS p FROM pts GROUP BY request_id)
-- The trend-chart answer of every valid web-form request.
SELECT t.request_id, t.cik, t.company_name,
       coalesce(list({'epoch_ms': (epoch(p.date_time) * 1000)::BIGINT, 'value': p.u / k.p} ORDER BY p.date_time)
                FILTER (WHERE p.date_time IS NOT NULL), []) AS data
FROM ticked t LEFT JOIN pts p USING (request_id, cik) LEFT JOIN peak k USING (request_id)
GROUP BY t.request_id, t.cik, t.company_name
