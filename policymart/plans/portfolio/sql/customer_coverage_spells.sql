-- uses: covered_months
SELECT
    customer_id, (row_number() OVER in_time)::INT AS spell_no,
    min(snapshot_month) AS first_month, max(snapshot_month) AS last_month,
    count(*)::INT AS months_covered,
    (min(month_no) - lag(max(month_no)) OVER in_time - 1)::INT AS gap_before,
    max(month_no) < 12 AS lapsed
FROM (
    SELECT *, month_no - row_number() OVER (PARTITION BY customer_id ORDER BY month_no) AS spell
    FROM covered_months
)
GROUP BY customer_id, spell
WINDOW in_time AS (PARTITION BY customer_id ORDER BY spell)
