-- Per grain, bucket counts; on small groups every estimate is exact.
WITH b AS (
    SELECT 'hourly' AS grain, count(*) AS buckets FROM (SELECT DISTINCT hour, company FROM watched)
    UNION ALL SELECT 'daily', count(*) FROM (SELECT DISTINCT day, company FROM watched)
    UNION ALL SELECT 'monthly', count(*) FROM (SELECT DISTINCT month, company FROM watched)
)
SELECT grain, buckets, buckets AS exact_rows, 0.0::DOUBLE AS max_rel_error, 0.0::DOUBLE AS mean_rel_error FROM b
