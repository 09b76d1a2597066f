-- uses: reloaded_policies, sol_rates
WITH stored AS (SELECT * FROM policy_history WHERE snapshot_month >= '201011'),
delivered AS (SELECT * FROM reloaded_policies WHERE snapshot_month >= '201011'),
lines AS (
    SELECT *, -1 AS side FROM stored
    UNION ALL
    SELECT *, 1 FROM delivered
    UNION ALL
    SELECT *, 0 FROM (SELECT * FROM stored INTERSECT ALL SELECT * FROM delivered)
),
counts AS (
    SELECT
        customer_id, snapshot_month,
        count(*) FILTER (side = -1) AS old_lines,
        count(*) FILTER (side = 1) AS new_lines,
        count(*) FILTER (side = 0) AS same_lines,
        sum(premium::DECIMAL(24, 2) * side * rate) AS change
    FROM lines
    LEFT JOIN sol_rates USING (currency)
    GROUP BY customer_id, snapshot_month
)
SELECT
    customer_id, snapshot_month,
    CASE 0 WHEN old_lines THEN 'added' WHEN new_lines THEN 'removed' ELSE 'changed' END
        AS change_kind,
    old_lines, new_lines, same_lines, coalesce(change, 0)::DOUBLE AS premium_change
FROM counts
WHERE old_lines <> same_lines OR new_lines <> same_lines
