-- uses: snapshot_row_counts
SELECT *, if(customer_rows * policy_rows * flag_rows = 0, 'dropped', 'multiplied') AS effect
FROM snapshot_row_counts
WHERE NOT (customer_rows = 1 AND flag_rows = 1 AND policy_rows >= 1)
