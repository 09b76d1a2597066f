-- uses: fact_in_soles, latest_months
SELECT
    customer_id, snapshot_month,
    round(sum(premium), 2)::DOUBLE AS total_premium,
    round(sum(sum_insured), 2)::DOUBLE AS total_sum_insured,
    round(sum(commission), 2)::DOUBLE AS total_commission
FROM fact_in_soles
SEMI JOIN latest_months USING (customer_id, snapshot_month)
GROUP BY customer_id, snapshot_month
