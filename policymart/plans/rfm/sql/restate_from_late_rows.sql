-- uses: customer_figures
-- after restatement: customer_figures
SELECT
    customer_id,
    coalesce(earlier.fact_rows, 0) AS old_rows, coalesce(later.fact_rows, 0) AS new_rows,
    (coalesce(later.premium, 0) - coalesce(earlier.premium, 0))::DOUBLE AS premium_change,
    earlier.rfm_segment AS old_segment, later.rfm_segment AS new_segment
FROM customer_figures AS earlier
FULL JOIN restated_customer_figures AS later USING (customer_id)
WHERE old_rows <> new_rows OR premium_change <> 0 OR old_segment IS DISTINCT FROM new_segment
