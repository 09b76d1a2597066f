-- uses: cleansed_customer_rows
WITH winners AS (
    SELECT * EXCLUDE (file_name, line_no, arrived_at)
    FROM cleansed_customer_rows
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, snapshot_month
        ORDER BY arrived_at DESC, file_name DESC, line_no DESC
    ) = 1
)
SELECT * REPLACE (income::DOUBLE AS income)
FROM (
    SELECT *, 'kept' AS origin
    FROM customer_history ANTI JOIN winners USING (customer_id, snapshot_month)
    UNION ALL
    SELECT *, 'updated' FROM winners SEMI JOIN customer_history USING (customer_id, snapshot_month)
    UNION ALL
    SELECT *, 'inserted' FROM winners ANTI JOIN customer_history USING (customer_id, snapshot_month)
)
