-- Bundles grow by one greater product at a time, for as long as enough persons hold them.
-- uses: fact
WITH RECURSIVE holdings AS (
    SELECT DISTINCT customer_id, product_code
    FROM fact
    WHERE sex IN ('M', 'F') AND product_code IS NOT NULL
),
held (customer_id, products, persons) AS (
    SELECT customer_id, [product_code], (SELECT count(DISTINCT customer_id) FROM holdings)
    FROM holdings
    UNION ALL
    SELECT customer_id, list_append(products, product_code), persons
    FROM held
    JOIN holdings USING (customer_id)
    WHERE product_code > products[-1]
    QUALIFY 1000 * count(*) OVER (PARTITION BY products, product_code) >= greatest(persons, 2000)
)
SELECT
    array_to_string(products, '+') AS bundle, len(products)::INT AS bundle_size,
    count(*) AS customers, count(*) / persons AS support
FROM held
WHERE len(products) > 1
GROUP BY products, persons
