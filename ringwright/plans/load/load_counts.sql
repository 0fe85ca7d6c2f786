SELECT ['file', 'run', NULL, 'total'][grouping(run_id, file_name) + 1] AS level, run_id, file_name AS batch_file,
       count(*) AS n_requests, count(*) - count(file_rows) AS n_missing,
       coalesce(sum(file_rows), 0)::bigint AS rows_inserted
FROM load_requests LEFT JOIN ${file_rows} USING (file_name)
GROUP BY ROLLUP (run_id, file_name)
