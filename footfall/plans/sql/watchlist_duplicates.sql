-- Watched keys listed on two or more lines.
SELECT cik, count(*) AS n_lines, list_sort(list(line_no)) AS line_nos, max(line_no) AS winning_line_no,
       arg_max(ticker, line_no) AS ticker, arg_max(name, line_no) AS name
FROM watch_lines GROUP BY cik HAVING count(*) >= 2
