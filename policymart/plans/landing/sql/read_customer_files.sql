-- uses: landed_feed_lines
SELECT
    file_path, fields[1] AS customer_id, fields[2] AS agency_code, fields[3] AS segment_code,
    fields[4] AS snapshot_month, fields[5] AS sex, fields[6] AS age, fields[7] AS geo_code,
    fields[8] AS income, fields[9] AS status_code, fields[10] AS signup_date
FROM landed_feed_lines
WHERE feed = 'customer' AND NOT is_header AND problem IS NULL
