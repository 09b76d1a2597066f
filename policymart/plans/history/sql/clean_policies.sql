-- uses: cleansed_policy_rows
SELECT
    file_name, line_no, customer_id, snapshot_month, product_code, channel_code, currency,
    start_date, expiry_date, COLUMNS(['premium', 'sum_insured', 'commission'])::DOUBLE
FROM cleansed_policy_rows
