-- How many rows each history holds for every customer and month found in any of them.
SELECT
    customer_id, snapshot_month, coalesce(customer_rows, 0) AS customer_rows,
    coalesce(policy_rows, 0) AS policy_rows, coalesce(flag_rows, 0) AS flag_rows
FROM (
    SELECT customer_id, snapshot_month, count(*) AS customer_rows FROM customer_history GROUP BY ALL
)
FULL JOIN (
    SELECT customer_id, snapshot_month, count(*) AS policy_rows FROM policy_history GROUP BY ALL
) USING (customer_id, snapshot_month)
FULL JOIN (
    SELECT customer_id, snapshot_month, count(*) AS flag_rows FROM flag_history GROUP BY ALL
) USING (customer_id, snapshot_month)
