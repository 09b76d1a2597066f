-- uses: policies_in_soles
SELECT
    customer_id, amount::DOUBLE AS premium, row_number() OVER largest_first AS premium_rank,
    (sum(amount) OVER largest_first)::DOUBLE / (sum(amount) OVER ())::DOUBLE AS cumulative_share
FROM (SELECT customer_id, sum(premium) AS amount FROM policies_in_soles GROUP BY customer_id)
WHERE amount > 0
WINDOW largest_first AS (ORDER BY amount DESC, customer_id)
