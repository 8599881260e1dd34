-- Per log file, every file included: the load report.
WITH a AS (
    SELECT file_name, ip IS NOT DISTINCT FROM 'ip' AS is_header,
           CASE WHEN regexp_full_match(date || ' ' || time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS ts,
           accession, size
    FROM access_log
), b AS (
    SELECT file_name, is_header,
           NOT is_header AND ts IS NOT NULL AND accession IS NOT NULL AND accession <> '' AS is_valid,
           split_part(accession, '-', 1) AS company,
           coalesce(CASE WHEN regexp_full_match(size, '(?i)\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)\s*')
                         THEN TRY_CAST(trim(size) AS DOUBLE) END, 0.0) AS size
    FROM a
)
SELECT file_name, regexp_full_match(file_name, 'log201[0-9]{5}\.csv') AS in_range,
       count(*) AS lines, count(*) FILTER (WHERE is_header) AS header_lines,
       count(*) FILTER (WHERE is_valid) AS valid_lines,
       count(*) FILTER (WHERE NOT is_header AND NOT is_valid) AS invalid_lines,
       count(*) FILTER (WHERE is_valid AND company IN (SELECT cik FROM watch)) AS watched_lines,
       coalesce(sum(size) FILTER (WHERE is_valid), 0.0) AS bytes
FROM b GROUP BY file_name
