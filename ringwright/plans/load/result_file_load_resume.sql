SELECT * EXCLUDE (request_id) FROM ${delivered_rows}
WHERE request_id IN (SELECT min(request_id) FROM load_requests GROUP BY source, file_name)
EXCEPT ALL
SELECT * EXCLUDE (created) FROM loaded_fragments
