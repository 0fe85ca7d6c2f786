WITH held AS (SELECT *, count(*) OVER (PARTITION BY fragment_h4) AS n_all FROM ${postings}),
members AS (
    SELECT *, count(*) OVER (PARTITION BY list_file) AS list_size
    FROM (SELECT DISTINCT list_file, line_text AS id FROM id_list_lines WHERE line_text IN (SELECT id FROM held))
)
SELECT list_file, fragment_h4, list_size, count(*) AS n_list, n_all,
       (count(*) / list_size) / (n_all / (SELECT count(DISTINCT id) FROM held)) AS enrichment
FROM members JOIN held USING (id)
GROUP BY list_file, fragment_h4, list_size, n_all
HAVING count(*) >= 3
