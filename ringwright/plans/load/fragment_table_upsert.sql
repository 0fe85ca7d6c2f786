WITH winning AS (
    SELECT DISTINCT * EXCLUDE (request_id) FROM ${delivered_rows}
    QUALIFY request_id = max(request_id) OVER (PARTITION BY source, id)
)
SELECT * EXCLUDE (created) FROM loaded_fragments ANTI JOIN winning USING (source, id)
UNION ALL
SELECT * FROM winning
