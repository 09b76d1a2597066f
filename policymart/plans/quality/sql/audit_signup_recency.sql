-- uses: person_rows
SELECT
    customer_id,
    (DATE '2011-01-01' - arg_max_null(signed_up_on, signup_date))::INT AS text_recency,
    (DATE '2011-01-01' - max(signed_up_on))::INT AS recency,
    count(DISTINCT signed_up_on) AS signup_dates,
    text_recency IS DISTINCT FROM recency AS differs
FROM person_rows
GROUP BY customer_id
