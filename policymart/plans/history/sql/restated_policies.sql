-- The policy history once late rows have replaced those with their customer and month.
-- uses: cleansed_policy_rows
WITH late AS (
    SELECT * EXCLUDE (file_name, line_no, arrived_at)
    FROM cleansed_policy_rows
    WHERE snapshot_month < '201011'
)
SELECT * FROM policy_history ANTI JOIN late USING (customer_id, snapshot_month)
UNION ALL BY NAME
SELECT * FROM late
