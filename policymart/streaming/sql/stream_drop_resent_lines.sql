SELECT DISTINCT * EXCLUDE (file_name, line_no, arrived_at) FROM customer_feed
