-- uses: fact, code_members
WITH uses AS (
    SELECT
        unnest(['sex', 'status', 'channel', 'age_band', 'income_band']) AS dimension_name,
        unnest([sex, status_code, channel_code, age_band_id::VARCHAR, income_band_id::VARCHAR])
            AS code,
        customer_id
    FROM fact
)
SELECT dimension_name, code, label, count(customer_id) AS fact_rows
FROM code_members
LEFT JOIN uses USING (dimension_name, code)
GROUP BY ALL
