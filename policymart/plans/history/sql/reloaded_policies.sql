-- Policy history after a reload from the cut month.
-- uses: cleansed_policy_rows
SELECT * FROM policy_history WHERE snapshot_month < '201011'
UNION ALL BY NAME
SELECT * EXCLUDE (file_name, line_no, arrived_at)
FROM cleansed_policy_rows
WHERE snapshot_month >= '201011'
