WITH result_lines AS (
    SELECT 'dump' AS file_name, 0 AS line_no,
           array_to_string(list_transform([id, h1, h2, h3, h4, h5, fragment_h4, fragment_smiles],
                                          lambda value: coalesce(value, '')), chr(9)) AS line_text
    FROM loaded_fragments
    WHERE NOT regexp_matches(concat(id, h1, h2, h3, h4, h5, fragment_h4, fragment_smiles), '[\t\r\n"]')
)
SELECT id, h1, h2, h3, h4, h5, fragment_h4, fragment_smiles FROM ${good_lines}
