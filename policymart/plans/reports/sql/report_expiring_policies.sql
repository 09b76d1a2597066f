-- uses: policies_in_soles, scored_persons, readable_dates
SELECT
    customer_id, product_code, day AS expires_on, (day - DATE '2011-01-01')::INT AS days_left,
    rfm_segment, count(*) AS line_count, sum(premium)::DOUBLE AS premium
FROM policies_in_soles
JOIN scored_persons USING (customer_id)
JOIN readable_dates ON text = trim(expiry_date, ' ')
WHERE snapshot_month = '201012' AND rfm_segment <> '1. Bajo' AND days_left BETWEEN 0 AND 90
GROUP BY customer_id, product_code, day, rfm_segment
