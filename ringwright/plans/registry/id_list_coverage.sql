WITH spellings AS (
    SELECT text,
           translate(trim(text, ' ' || chr(65279)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidy
    FROM (SELECT sample_id AS text FROM samples UNION SELECT line_text FROM id_list_lines)
), lines AS (
    SELECT list_file, line_text,
           line_text IN (SELECT sample_id FROM samples) AS known,
           line_text IN (SELECT sample_id FROM samples WHERE smiles_iso IS NOT NULL) AS found,
           tidy IN (SELECT tidy FROM samples JOIN spellings ON text = sample_id) AS near
    FROM id_list_lines JOIN spellings ON text = line_text
)
SELECT list_file, count(*) AS n_lines, count(DISTINCT line_text) AS n_ids, count(*) FILTER (found) AS n_found,
       count(*) FILTER (known AND NOT found) AS n_no_structure, count(*) FILTER (NOT known) AS n_unknown,
       count(*) FILTER (near AND NOT known) AS n_near
FROM lines GROUP BY list_file
