-- The fact with its amounts also in soles, where nulls and currencies without a rate are 0.
-- uses: fact, sol_rates
SELECT
    *,
    coalesce(total_premium * rate, 0) AS premium,
    coalesce(total_sum_insured * rate, 0) AS sum_insured,
    coalesce(total_commission * rate, 0) AS commission
FROM fact
LEFT JOIN sol_rates USING (currency)
