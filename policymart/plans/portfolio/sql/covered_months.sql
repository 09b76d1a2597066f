-- Each customer's closed months with a policy line, and their premium in soles.
-- uses: policies_in_soles, closed_months
SELECT customer_id, snapshot_month, month_no, sum(premium) AS premium
FROM policies_in_soles
JOIN closed_months USING (snapshot_month)
GROUP BY customer_id, snapshot_month, month_no
