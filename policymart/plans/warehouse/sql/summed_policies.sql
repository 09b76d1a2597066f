-- Policy lines summed to the grain of the fact.
SELECT
    customer_id, snapshot_month, product_code, channel_code, currency,
    trim(start_date, ' ') AS start_date, trim(expiry_date, ' ') AS expiry_date,
    sum(premium) AS total_premium, sum(sum_insured) AS total_sum_insured,
    sum(commission) AS total_commission
FROM policy_history
GROUP BY ALL
