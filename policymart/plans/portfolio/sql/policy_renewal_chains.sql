-- uses: dated_policies
WITH RECURSIVE terms AS (
    SELECT customer_id, product_code, starts_on, min(expires_on) AS ends_on
    FROM dated_policies
    GROUP BY ALL
),
reached AS (
    SELECT customer_id, product_code, starts_on AS origin, starts_on, ends_on FROM terms
    UNION ALL
    SELECT customer_id, product_code, origin, terms.starts_on, terms.ends_on
    FROM reached
    JOIN terms USING (customer_id, product_code)
    WHERE terms.starts_on = reached.ends_on
)
SELECT customer_id, product_code, min(origin) AS first_start, last_expiry, count(*) AS terms
FROM (
    SELECT
        customer_id, product_code, origin, max(starts_on) AS last_start, max(ends_on) AS last_expiry
    FROM reached
    GROUP BY ALL
)
GROUP BY customer_id, product_code, last_start, last_expiry
