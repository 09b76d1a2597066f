-- Policy history with its premium in soles, where nulls and currencies without a rate are 0.
-- uses: sol_rates
SELECT * REPLACE (coalesce(premium::DECIMAL(24, 2) * rate, 0) AS premium)
FROM policy_history
LEFT JOIN sol_rates USING (currency)
