-- First name per key.
SELECT cik, company_name FROM directory
