-- after reload: fact
SELECT
    snapshot_month, product_code, currency, count(*) AS fact_rows,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(total_premium), 0)::DOUBLE AS total_premium,
    coalesce(sum(total_sum_insured), 0)::DOUBLE AS total_sum_insured,
    coalesce(sum(total_commission), 0)::DOUBLE AS total_commission
FROM reloaded_fact
GROUP BY snapshot_month, product_code, currency
