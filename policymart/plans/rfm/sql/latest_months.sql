-- Each customer's last month as a person.
-- uses: fact
SELECT customer_id, max(snapshot_month) FILTER (sex IN ('M', 'F')) AS snapshot_month
FROM fact
GROUP BY customer_id
