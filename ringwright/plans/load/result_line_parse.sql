WITH split AS (
    SELECT file_name, line_no, string_split(rtrim(line_text, chr(9)), chr(9)) AS fields,
           CASE WHEN starts_with(line_text, 'STRUC_ID') THEN NULL
                WHEN regexp_full_match(line_text, '\t+') THEN 0
                ELSE len(fields) END::int AS n_fields
    FROM result_lines
), shaped AS (
    SELECT *, CASE WHEN n_fields IS NULL THEN 'header'
                   WHEN n_fields = 1 THEN 'id_only'
                   WHEN n_fields = 6 THEN 'keys_only'
                   WHEN n_fields >= 8 THEN 'full'
                   ELSE 'malformed' END AS shape,
           if(shape IN ('header', 'malformed'), [], fields) AS used
    FROM split
)
SELECT file_name, line_no, shape, n_fields, used[1] AS id, used[2] AS h1, used[3] AS h2, used[4] AS h3,
       used[5] AS h4, used[6] AS h5, used[7] AS fragment_h4, used[8] AS fragment_smiles
FROM shaped
