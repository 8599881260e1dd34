-- Companies that the same visitors read on the same day, crawlers left out.
WITH people AS (
    SELECT ip, split_part(accession, '-', 1) AS company,
           CASE WHEN regexp_full_match(date || ' ' || time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM lines
    WHERE NOT coalesce(TRY_CAST(crawler AS DOUBLE) = 1.0, false) AND accession IS NOT NULL AND accession <> ''
), days AS (
    SELECT DISTINCT ip, company AS cik, date_trunc('day', date_trunc('hour', ts + INTERVAL 30 MINUTE) + INTERVAL 12 HOUR) AS day
    FROM people WHERE ts IS NOT NULL AND company IN (SELECT cik FROM watch)
), pairs AS (
    SELECT a.cik, b.cik AS peer_cik, count(*) AS shared_days
    FROM days a JOIN days b ON a.ip = b.ip AND a.day = b.day AND a.cik <> b.cik GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cik ORDER BY shared_days DESC, peer_cik) AS rank FROM pairs
)
SELECT r.cik, r.rank, r.peer_cik, d.company_name, r.shared_days, r.shared_days / (SELECT count(*) FROM days x WHERE x.cik = r.cik)
FROM ranked r LEFT JOIN directory d ON d.cik = r.peer_cik WHERE r.rank <= 10
