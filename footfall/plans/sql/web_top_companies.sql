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
), scores AS (
    SELECT v.request_id, r.cik, sum(r.u)::BIGINT AS sum_unique_requests
    FROM valid v JOIN rows r ON r.grain = v.grain AND r.date_time BETWEEN v.s AND v.e
    GROUP BY v.request_id, r.cik
), ranked AS (
    SELECT s.request_id, row_number() OVER (PARTITION BY s.request_id ORDER BY sum_unique_requests DESC, s.cik)::INTEGER AS rank,
           d.company_name, s.cik, sum_unique_requests
    FROM scores s JOIN directory d USING (cik)
)
-- The ranking answer of every valid web-form request.
SELECT * FROM ranked WHERE rank <= 10
