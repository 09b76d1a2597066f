-- uses: covered_months
WITH followed AS (
    SELECT
        customer_id, min(snapshot_month) AS cohort_month, min(month_no) AS first_no,
        unnest(range(min(month_no), 13)) AS month_no
    FROM covered_months
    GROUP BY customer_id
)
SELECT
    cohort_month, (month_no - first_no)::INT AS months_since, count(*) AS cohort_size,
    count(snapshot_month) AS active_customers, count(snapshot_month) / count(*) AS retention_rate
FROM followed
LEFT JOIN covered_months USING (customer_id, month_no)
GROUP BY cohort_month, months_since
