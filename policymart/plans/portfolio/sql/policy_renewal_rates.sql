-- uses: dated_policies
SELECT
    product_code, strftime(expires_on, '%Y%m') AS expiry_month, count(*) AS due_policies,
    count(*) FILTER (is_renewed) AS renewed_policies,
    renewed_policies / due_policies AS renewal_rate
FROM (
    SELECT *, EXISTS (
        SELECT 1
        FROM dated_policies successor
        WHERE successor.customer_id = due.customer_id
            AND successor.product_code = due.product_code
            AND successor.starts_on - due.expires_on BETWEEN 0 AND 30
    ) AS is_renewed
    FROM dated_policies due
    WHERE expires_on BETWEEN DATE '2010-01-01' AND DATE '2010-11-30'
)
GROUP BY product_code, expiry_month
