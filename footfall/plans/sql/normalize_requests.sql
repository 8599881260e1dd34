-- Valid requests, typed.
SELECT ip, ts, company, accession, log_cik, size, file_name FROM requests
