-- uses: cleansed_customer_rows
SELECT
    * EXCLUDE (file_name, line_no, arrived_at) REPLACE (income::DOUBLE AS income),
    count(*) OVER (PARTITION BY customer_id) AS rows_seen
FROM cleansed_customer_rows
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY snapshot_month DESC, arrived_at DESC, file_name DESC, line_no DESC
) = 1
