-- uses: screened_feed_rows
SELECT feed, file_name, line_no, customer_id, reason
FROM screened_feed_rows
WHERE reason IS NOT NULL
