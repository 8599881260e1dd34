-- Bounds, validity and grain of every web-form request.
WITH p AS (
    SELECT request_id, len("check")::INTEGER AS n_checked,
           regexp_replace(date_time_range, '^\s+|\s+$', '', 'g') AS t
    FROM ui_requests
), b AS (
    SELECT request_id, n_checked,
           CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2} - [0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
                THEN try_strptime(substr(t, 1, 16), '%Y-%m-%d %H:%M') END AS s,
           CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2} - [0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
                THEN try_strptime(substr(t, 20, 16), '%Y-%m-%d %H:%M') END AS e
    FROM p
)
SELECT request_id,
       CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN s END AS range_start,
       CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN e END AS range_end,
       coalesce(s IS NOT NULL AND e IS NOT NULL AND e >= s, false) AS valid,
       CASE WHEN s IS NOT NULL AND e IS NOT NULL AND e >= s
            THEN CASE WHEN e - s > INTERVAL 7 DAY THEN 'daily' ELSE 'hourly' END END AS grain,
       n_checked
FROM b
