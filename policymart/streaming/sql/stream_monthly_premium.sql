-- uses: cleansed_policy_rows, sol_rates
SELECT
    snapshot_month, channel_code, product_code, count(*) AS line_count,
    coalesce(sum(premium::DECIMAL(24, 2) * rate), 0)::DOUBLE AS premium,
    coalesce(sum(commission::DECIMAL(24, 2) * rate), 0)::DOUBLE AS commission
FROM cleansed_policy_rows
LEFT JOIN sol_rates USING (currency)
GROUP BY snapshot_month, channel_code, product_code
