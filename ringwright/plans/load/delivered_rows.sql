SELECT id, h1, h2, h3, h4, h5, fragment_h4, fragment_smiles, source, file_name AS batch_file, request_id
FROM load_requests JOIN ${good_lines} USING (file_name)
