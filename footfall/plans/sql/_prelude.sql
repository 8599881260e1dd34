-- Shared relations of the reference SQL (DuckDB), over the archive tables
-- registered as views access_log, watchlist, cik_lookup and ui_requests.
-- lines: data lines of the 2010-2019 files without header lines.
-- requests: valid lines, typed. watch: padded watched keys, last line wins.
-- watched: requests of watched companies. directory: first name per key.
WITH lines AS (
    SELECT *
    FROM access_log
    WHERE regexp_full_match(file_name, 'log201[0-9]{5}\.csv')
      AND ip IS DISTINCT FROM 'ip'
),
typed AS (
    SELECT
        ip,
        CASE WHEN regexp_full_match(date || ' ' || time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS ts,
        accession,
        cik AS log_cik,
        coalesce(CASE WHEN regexp_full_match(size, '(?i)\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)\s*')
                      THEN TRY_CAST(trim(size) AS DOUBLE) END, 0.0) AS size,
        file_name,
        date,
        time
    FROM lines
),
requests AS (
    SELECT ip, ts, split_part(accession, '-', 1) AS company, accession, log_cik, size, file_name
    FROM typed
    WHERE ts IS NOT NULL AND accession IS NOT NULL AND accession <> ''
),
bucketed AS (
    SELECT *,
        date_trunc('hour', ts + INTERVAL 30 MINUTE) AS hour,
        date_trunc('day', date_trunc('hour', ts + INTERVAL 30 MINUTE) + INTERVAL 12 HOUR) AS day,
        date_trunc('month', date_trunc('day', date_trunc('hour', ts + INTERVAL 30 MINUTE) + INTERVAL 12 HOUR)) AS month
    FROM requests
),
watch_fields AS (
    SELECT
        line_no,
        regexp_extract_all(line, '(\s*"(?:[^"]|"")*"\s*|[^,]*)(?:,|$)', 1) AS f
    FROM watchlist
    WHERE line_no > 1 AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
),
watch_parsed AS (
    SELECT
        line_no,
        regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS raw_cik,
        regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS raw_ticker,
        regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS raw_name
    FROM watch_fields
),
watch_lines AS (
    SELECT
        line_no,
        CASE WHEN length(raw_cik) >= 10 THEN raw_cik ELSE lpad(raw_cik, 10, '0') END AS cik,
        CASE WHEN raw_ticker LIKE '"%"' THEN replace(raw_ticker[2:-2], '""', '"') ELSE raw_ticker END AS ticker,
        regexp_replace(CASE WHEN raw_name LIKE '"%"' THEN replace(raw_name[2:-2], '""', '"') ELSE raw_name END, '^\s+|\s+$', '', 'g') AS name
    FROM watch_parsed
    WHERE regexp_full_match(raw_cik, '[0-9]+')
),
watch AS (
    SELECT cik, arg_max(name, line_no) AS name, arg_max(ticker, line_no) AS ticker
    FROM watch_lines
    GROUP BY cik
),
watched AS (
    SELECT b.* FROM bucketed b WHERE b.company IN (SELECT cik FROM watch)
),
lookup_text AS (
    SELECT
        line_no,
        array_to_string(
            list_transform(range(octet_length(line)), lambda i: chr(('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER)),
            ''
        ) AS text
    FROM cik_lookup
),
lookup AS (
    SELECT line_no, company_name, CASE WHEN length(digits) >= 10 THEN digits ELSE lpad(digits, 10, '0') END AS cik
    FROM (
        SELECT
            line_no,
            regexp_replace(regexp_extract(text, '(?s)^(.*):\s*(\d+)\s*:?\s*$', 1), '^\s+|\s+$', '', 'g') AS company_name,
            regexp_extract(text, '(?s)^(.*):\s*(\d+)\s*:?\s*$', 2) AS digits
        FROM lookup_text
        WHERE regexp_matches(text, '(?s)^(.*):\s*(\d+)\s*:?\s*$')
    )
    WHERE company_name <> ''
),
directory AS (
    SELECT cik, arg_min(company_name, line_no) AS company_name FROM lookup GROUP BY cik
)
