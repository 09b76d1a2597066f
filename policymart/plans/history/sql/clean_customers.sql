-- uses: cleansed_customer_rows
SELECT
    file_name, line_no,
    * EXCLUDE (file_name, line_no, arrived_at) REPLACE (income::DOUBLE AS income)
FROM cleansed_customer_rows
