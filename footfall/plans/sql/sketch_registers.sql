-- 32-register sketch per watched company and hour, with its estimate.
WITH h AS (
    SELECT hour, company, ('0x' || substr(md5(ip), 1, 15))::BIGINT AS hv
    FROM watched WHERE ip <> ''
), r AS (
    SELECT hour, company, hv % 32 AS reg,
           CASE WHEN (hv >> 5) = 0 THEN 56 ELSE 56 - length(bin(hv >> 5)) END AS rnk
    FROM h
), g AS (
    SELECT hour, company, reg, max(rnk) AS rnk FROM r GROUP BY ALL
), regs AS (
    SELECT k.hour, k.company,
           list(coalesce(g.rnk, 0)::INTEGER ORDER BY s.i) AS registers
    FROM (SELECT DISTINCT hour, company FROM watched) k
    CROSS JOIN (SELECT range AS i FROM range(32)) s
    LEFT JOIN g ON g.hour = k.hour AND g.company = k.company AND g.reg = s.i
    GROUP BY k.hour, k.company
), est AS (
    SELECT hour, company, registers,
           0.697 * 1024 / list_sum(list_transform(registers, lambda x: pow(2.0, -x))) AS raw,
           len(list_filter(registers, lambda x: x = 0)) AS zeros
    FROM regs
)
SELECT hour AS date_time, company AS cik, registers,
       floor(CASE WHEN raw <= 80 AND zeros > 0 THEN 32 * ln(32.0 / zeros) ELSE raw END + 0.5)::BIGINT AS unique_requests
FROM est
