SELECT list_file, line_no, line_text AS struc_id, min(smiles_iso) AS structure, count(smiles_iso) AS n_matches
FROM id_list_lines LEFT JOIN samples ON sample_id = line_text
GROUP BY ALL
