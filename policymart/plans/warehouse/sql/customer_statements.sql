-- uses: quarantine_feed_rows, fact_in_soles
WITH requests AS (SELECT DISTINCT rtrim(customer_id, ' ') AS customer_id FROM quarantine_feed_rows)
SELECT
    customer_id, coalesce(snapshot_month, '') AS snapshot_month,
    count(snapshot_month) AS fact_rows, count(DISTINCT product_code) AS products,
    coalesce(sum(premium), 0)::DOUBLE AS premium,
    coalesce(sum(sum_insured), 0)::DOUBLE AS sum_insured,
    coalesce(sum(commission), 0)::DOUBLE AS commission
FROM requests
LEFT JOIN fact_in_soles USING (customer_id)
WHERE customer_id <> ''
GROUP BY 1, 2
