-- after reload: rfm_customer_mart
SELECT
    customer_id, recency, frequency, monetary, rfm_segment, channel, total_premium,
    count(*) AS mart_rows
FROM reloaded_rfm_customer_mart
GROUP BY ALL
