SELECT * FROM ${result_line_parse} WHERE shape NOT IN ('header', 'malformed')
