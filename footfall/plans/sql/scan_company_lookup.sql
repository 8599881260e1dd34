-- Well-formed lookup lines.
SELECT line_no, company_name, cik FROM lookup
