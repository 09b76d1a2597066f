-- after reload: rfm_base_metrics, person_rows
SELECT *
FROM reloaded_rfm_base_metrics
JOIN (
    SELECT customer_id, count(*) FILTER (snapshot_month >= '201011') AS new_rows
    FROM reloaded_person_rows
    GROUP BY customer_id
) USING (customer_id)
