-- uses: screened_feed_rows
SELECT
    rtrim(customer_id, ' ') AS customer_id, snapshot_month, left(COLUMNS('^flag_'), 1),
    file_name, line_no, arrived_at
FROM flag_feed
SEMI JOIN (FROM screened_feed_rows WHERE feed = 'flag' AND reason IS NULL)
    USING (file_name, line_no)
