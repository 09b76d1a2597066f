-- The flag history once late rows have replaced those with their customer and month.
-- uses: cleansed_flag_rows
WITH late AS (
    SELECT * EXCLUDE (file_name, line_no, arrived_at)
    FROM cleansed_flag_rows
    WHERE snapshot_month < '201011'
)
SELECT * FROM flag_history ANTI JOIN late USING (customer_id, snapshot_month)
UNION ALL BY NAME
SELECT * FROM late
