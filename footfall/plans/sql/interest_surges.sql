-- Visitors of each day against the mean of the same weekday in the four weeks before.
WITH levels AS (
    SELECT day, company AS cik, count(DISTINCT ip) AS n FROM watched GROUP BY ALL
), compared AS (
    SELECT l.day, l.cik, l.n,
           (SELECT coalesce(sum(b.n), 0) / 4.0 FROM levels b WHERE b.cik = l.cik AND b.day IN (l.day - INTERVAL 7 DAY, l.day - INTERVAL 14 DAY, l.day - INTERVAL 21 DAY, l.day - INTERVAL 28 DAY)) AS baseline
    FROM levels l WHERE l.day >= (SELECT min(day) FROM bucketed) + INTERVAL 28 DAY
), scored AS (
    SELECT *, (n - baseline) / sqrt(baseline + 1) AS score FROM compared
), ranked AS (
    SELECT s.*, d.company_name, row_number() OVER (PARTITION BY s.day ORDER BY score DESC, s.cik) AS rank
    FROM scored s JOIN directory d ON d.cik = s.cik WHERE score > 0
)
SELECT day, rank, company_name, cik, n, baseline, score FROM ranked WHERE rank <= 10
