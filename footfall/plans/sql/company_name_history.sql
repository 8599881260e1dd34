-- Keys on several lookup lines, names in line order.
SELECT cik, count(*) AS n_lines, arg_min(company_name, line_no) AS chosen,
       list(company_name ORDER BY line_no) AS names
FROM lookup GROUP BY cik HAVING count(*) >= 2
