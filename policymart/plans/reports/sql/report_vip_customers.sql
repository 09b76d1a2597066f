-- uses: rfm_customer_mart
SELECT DISTINCT customer_id, recency, frequency, monetary, rfm_segment, channel, COLUMNS('^total_')
FROM rfm_customer_mart
WHERE flag_vip = '1'
