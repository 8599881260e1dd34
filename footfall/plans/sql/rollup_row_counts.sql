-- Row counts of the byte series and the three rollups.
SELECT 'bytes_hourly' AS table_name, count(DISTINCT hour) AS row_count FROM bucketed
UNION ALL SELECT 'uniques_hourly', count(*) FROM (SELECT DISTINCT hour, company FROM watched)
UNION ALL SELECT 'uniques_daily', count(*) FROM (SELECT DISTINCT day, company FROM watched)
UNION ALL SELECT 'uniques_monthly', count(*) FROM (SELECT DISTINCT month, company FROM watched)
