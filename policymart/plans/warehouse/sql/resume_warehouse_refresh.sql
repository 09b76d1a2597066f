-- after reload: import_history_tables, fact
SELECT * FROM reloaded_import_history_tables
UNION ALL
SELECT
    'fact', snapshot_month, count(*), count(DISTINCT customer_id),
    coalesce(sum(total_premium), 0)::DOUBLE
FROM reloaded_fact
GROUP BY snapshot_month
