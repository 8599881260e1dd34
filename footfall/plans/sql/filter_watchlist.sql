-- Valid requests of watched companies.
SELECT ip, ts, company, accession, log_cik, size, file_name FROM watched
