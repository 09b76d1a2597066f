-- uses: fact_in_soles
SELECT
    grouping(snapshot_month, channel_code, product_code, status_code)::INT AS summed_over,
    snapshot_month, channel_code, product_code, status_code, count(*) AS fact_rows,
    count(DISTINCT customer_id) AS customers, sum(premium)::DOUBLE AS premium,
    sum(commission)::DOUBLE AS commission
FROM fact_in_soles
GROUP BY CUBE (snapshot_month, channel_code, product_code, status_code)
HAVING count(*) > 0
