-- uses: history_amounts
SELECT
    table_name, snapshot_month, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
    coalesce(sum(amount), 0)::DOUBLE AS amount
FROM history_amounts
GROUP BY table_name, snapshot_month
