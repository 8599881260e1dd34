-- Valid requests with quarter-hour, hour, day and month labels.
SELECT ip, company, ts,
       time_bucket(INTERVAL 15 MINUTE, ts + INTERVAL 450 SECOND) AS quarter,
       hour, day, month
FROM bucketed
