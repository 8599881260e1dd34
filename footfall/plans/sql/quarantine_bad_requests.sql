-- Invalid data lines with their reason.
SELECT ip, date, time, accession, file_name,
       CASE WHEN ts IS NULL THEN 'bad_time' ELSE 'no_accession' END AS reason
FROM typed
WHERE ts IS NULL OR accession IS NULL OR accession = ''
