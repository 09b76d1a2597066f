-- The rows of the three histories with the amount that their control totals add up.
SELECT 'customer_history' AS table_name, snapshot_month, customer_id, income AS amount
FROM customer_history
UNION ALL
SELECT 'policy_history', snapshot_month, customer_id, premium FROM policy_history
UNION ALL
SELECT 'flag_history', snapshot_month, customer_id, 0 FROM flag_history
