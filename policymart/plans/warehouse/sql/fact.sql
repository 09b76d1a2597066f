-- The fact with exact amounts.
-- uses: banded_customers, summed_policies
SELECT *
FROM banded_customers
JOIN summed_policies USING (customer_id, snapshot_month)
JOIN flag_history USING (customer_id, snapshot_month)
