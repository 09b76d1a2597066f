-- Flag history after a reload from the cut month.
-- uses: cleansed_flag_rows
SELECT * FROM flag_history WHERE snapshot_month < '201011'
UNION ALL BY NAME
SELECT * EXCLUDE (file_name, line_no, arrived_at)
FROM cleansed_flag_rows
WHERE snapshot_month >= '201011'
