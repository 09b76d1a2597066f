-- uses: cleansed_customer_rows, cleansed_policy_rows, cleansed_flag_rows
SELECT
    policy.file_name, policy.line_no, customer_id, snapshot_month, product_code, currency,
    premium::DOUBLE AS premium, agency_code, geo_code, sex, flag_vip
FROM cleansed_policy_rows policy
JOIN cleansed_customer_rows USING (customer_id, snapshot_month)
JOIN cleansed_flag_rows USING (customer_id, snapshot_month)
