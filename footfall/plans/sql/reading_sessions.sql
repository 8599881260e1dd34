-- Sessions of people, crawlers left out: a gap of more than 30 minutes starts a new one.
WITH people AS (
    SELECT ip, accession, split_part(accession, '-', 1) AS company,
           CASE WHEN regexp_full_match(date || ' ' || time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM lines
    WHERE NOT coalesce(TRY_CAST(crawler AS DOUBLE) = 1.0, false) AND accession IS NOT NULL AND accession <> ''
), gaps AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts) > INTERVAL 30 MINUTE, true) AS starts
    FROM people WHERE ts IS NOT NULL
), sessions AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY ip ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session FROM gaps
), read AS (
    SELECT company AS cik, ip, session, count(DISTINCT accession) AS documents
    FROM sessions WHERE company IN (SELECT cik FROM watch) GROUP BY ALL
), visitors AS (
    SELECT cik, ip, count(*) AS sessions, count(*) FILTER (WHERE documents = 1) AS single, sum(documents) AS documents FROM read GROUP BY ALL
)
SELECT cik, sum(sessions)::BIGINT, sum(single)::BIGINT, sum(documents)::DOUBLE / sum(sessions), count(*), count(*) FILTER (WHERE sessions > 1)
FROM visitors GROUP BY cik
