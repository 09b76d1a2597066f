SELECT
    customer_id, snapshot_month, product_code, currency, premium::DOUBLE AS premium,
    middle::DOUBLE AS median_premium, premium::DOUBLE / middle::DOUBLE AS ratio
FROM (
    SELECT *, median(premium::DECIMAL(24, 4)) OVER (PARTITION BY product_code, currency) AS middle
    FROM policy_history
    WHERE premium > 0 AND product_code IS NOT NULL AND currency IS NOT NULL
    QUALIFY premium > 20 * middle
)
