WITH compared AS (
    SELECT source, file_name AS batch_file, file_rows,
           (SELECT count(*) FROM loaded_fragments s
            WHERE s.source = r.source AND s.batch_file = r.file_name) AS stored_rows
    FROM (SELECT DISTINCT source, file_name FROM load_requests) r LEFT JOIN ${file_rows} USING (file_name)
)
SELECT *, CASE WHEN file_rows IS NULL THEN 'missing_file'
               WHEN file_rows = stored_rows THEN 'complete'
               WHEN stored_rows = 0 THEN 'not_loaded'
               WHEN stored_rows < file_rows THEN 'short'
               ELSE 'excess' END AS status
FROM compared
