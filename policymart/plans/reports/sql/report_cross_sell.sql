-- uses: rfm_customer_mart
SELECT customer_id, missing_flag, channel, total_premium
FROM rfm_customer_mart UNPIVOT INCLUDE NULLS (value FOR missing_flag IN (COLUMNS('^flag_')))
WHERE rfm_segment = '3. Alto'
GROUP BY customer_id, missing_flag, channel, total_premium
HAVING count(*) FILTER (value = '1') = 0
