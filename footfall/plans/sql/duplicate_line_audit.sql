-- Per file, data lines repeating another line of the file.
WITH c AS (
    SELECT file_name, count(*) AS n
    FROM lines GROUP BY ip, date, time, zone, cik, accession, extention, code, size, idx, norefer, noagent, find, crawler, browser, file_name
)
SELECT file_name, sum(n)::BIGINT AS lines, (sum(n) - count(*))::BIGINT AS repeated, count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM c GROUP BY file_name HAVING count(*) FILTER (WHERE n > 1) > 0
