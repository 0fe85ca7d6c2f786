SELECT file_name, count(id) AS file_rows, min(line_no) FILTER (shape = 'malformed') AS bad_line
FROM ${result_line_parse} GROUP BY file_name
