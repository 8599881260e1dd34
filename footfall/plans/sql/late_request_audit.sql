-- Valid lines dated before or after their file's date.
WITH r AS (
    SELECT file_name, ts, CAST(ts AS DATE) AS d, strptime(substr(file_name, 4, 8), '%Y%m%d')::DATE AS fd FROM requests
)
SELECT file_name, count(*) FILTER (WHERE d < fd) AS late_lines, count(*) FILTER (WHERE d > fd) AS early_lines,
       min(ts) AS earliest_ts
FROM r WHERE d <> fd GROUP BY file_name
