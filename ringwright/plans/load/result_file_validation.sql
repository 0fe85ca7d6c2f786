SELECT file_name, count(*) AS n_lines, count(*) FILTER (shape = 'header') AS n_headers, count(id) AS n_good,
       count(*) FILTER (shape = 'malformed') AS n_malformed, arg_min(shape, line_no) = 'header' AS starts_with_header,
       count(*) FILTER (shape = 'id_only') AS n_failed,
       count(id) - count(DISTINCT line_text) FILTER (id IS NOT NULL) AS n_repeated,
       min(line_no) FILTER (shape = 'malformed') AS first_malformed_line, n_malformed = 0 AS loadable
FROM ${result_line_parse} JOIN result_lines USING (file_name, line_no)
GROUP BY file_name
