-- uses: fact_in_soles, closed_months
WITH months AS (
    SELECT
        snapshot_month, coalesce(sum(premium), 0) AS amount,
        count(DISTINCT customer_id) AS customers,
        lag(coalesce(sum(premium), 0)) OVER (ORDER BY snapshot_month) AS previous
    FROM closed_months
    LEFT JOIN fact_in_soles USING (snapshot_month)
    GROUP BY snapshot_month
)
SELECT
    snapshot_month, amount::DOUBLE AS premium, customers,
    (amount - previous)::DOUBLE AS premium_change,
    premium_change / nullif(previous, 0)::DOUBLE AS growth_rate,
    (sum(amount - previous) OVER ())::DOUBLE / 11 AS mean_change
FROM months
