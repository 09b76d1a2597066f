-- uses: rfm_customer_mart
SELECT
    status, count(*) AS customers, count(*) FILTER (rfm_segment = '3. Alto') AS high_customers,
    sum(total_premium::DECIMAL(24, 2))::DOUBLE AS total_premium,
    sum(recency) / count(recency) AS mean_recency,
    sum(frequency) / count(frequency) AS mean_frequency,
    sum(monetary::DECIMAL(24, 2))::DOUBLE / count(monetary) AS mean_monetary
FROM (SELECT DISTINCT ON (customer_id, status) * FROM rfm_customer_mart)
GROUP BY status
