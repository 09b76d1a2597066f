-- uses: covered_months
SELECT
    agency_code, count(*) AS customers, count(closing.premium) AS retained,
    retained / customers AS retention_rate,
    sum(opening.premium)::DOUBLE AS opening_premium,
    coalesce(sum(closing.premium), 0)::DOUBLE AS closing_premium,
    closing_premium / nullif(opening_premium, 0) AS premium_retention
FROM (
    SELECT customer_id, min(agency_code) AS agency_code
    FROM customer_history
    WHERE snapshot_month = '201001' AND agency_code IS NOT NULL
    GROUP BY customer_id
)
JOIN (FROM covered_months WHERE month_no = 1) opening USING (customer_id)
LEFT JOIN (FROM covered_months WHERE month_no = 12) closing USING (customer_id)
GROUP BY agency_code
