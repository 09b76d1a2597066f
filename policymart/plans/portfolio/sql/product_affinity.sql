WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY product_code) AS holders
    FROM (SELECT DISTINCT customer_id, product_code FROM policy_history)
    WHERE product_code IS NOT NULL
)
SELECT
    one.product_code, other.product_code AS other_product, count(*) AS both_customers,
    count(*) / one.holders AS confidence,
    confidence / (other.holders / (SELECT count(DISTINCT customer_id) FROM holdings)) AS lift
FROM holdings one
JOIN holdings other USING (customer_id)
WHERE one.product_code <> other.product_code
GROUP BY one.product_code, other.product_code, one.holders, other.holders
