-- Data lines of the 2010-2019 files, header lines left out.
SELECT ip, date, time, zone, cik, accession, extention, code, size, idx, norefer, noagent, find, crawler, browser, file_name
FROM lines
