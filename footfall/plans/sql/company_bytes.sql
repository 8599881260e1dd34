-- Bytes served and requests per watched company and day label.
SELECT day AS date_time, company AS cik, count(*) AS requests, sum(size) AS size
FROM watched GROUP BY day, company
