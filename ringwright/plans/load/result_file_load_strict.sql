WITH good AS ${good_lines},
checked AS (
    SELECT *, count(bad_line) OVER (PARTITION BY run_id ORDER BY request_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_stops
    FROM load_requests LEFT JOIN ${file_rows} USING (file_name)
), outcomes AS (
    SELECT *, CASE WHEN file_rows IS NULL THEN 'missing'
                   WHEN earlier_stops > 0 THEN 'not_reached'
                   WHEN bad_line IS NOT NULL THEN 'stopped'
                   ELSE 'loaded' END AS status,
           (SELECT count(*) FROM good WHERE good.file_name = checked.file_name AND line_no < bad_line) AS reached
    FROM checked
)
SELECT request_id, run_id, file_name AS batch_file, status,
       CASE status WHEN 'loaded' THEN file_rows WHEN 'stopped' THEN reached // 1000 * 1000 ELSE 0 END AS rows_committed,
       if(status = 'stopped', bad_line, NULL) AS stop_line
FROM outcomes
