-- Each person's metrics under every definition. The monetary mean is worked out in whole cents.
-- uses: person_rows
SELECT
    customer_id,
    (DATE '2011-01-01' - max(signed_up_on))::INT AS recency,
    count(*) AS frequency,
    sign(sum(premium_units))
        * ((abs(sum(premium_units)) + 50 * count(premium_units)) // (100 * count(premium_units)))
        AS cents,
    cents / 100 AS monetary,
    max(snapshot_month) AS last_month,
    (DATE '2011-01-01' - max(started_on))::INT AS purchase_recency,
    count(DISTINCT snapshot_month) AS months_present,
    (DATE '2011-01-01' - arg_max_null(signed_up_on, signup_date))::INT AS text_recency
FROM person_rows
GROUP BY customer_id
