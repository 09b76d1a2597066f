-- uses: snapshot_row_counts
SELECT
    snapshot_month, currency,
    coalesce(sum(premium), 0)::DOUBLE AS source_premium,
    coalesce(sum(premium) FILTER (k = 0), 0)::DOUBLE AS dropped_premium,
    coalesce(sum(premium * (k - 1)) FILTER (k > 1), 0)::DOUBLE AS repeated_premium,
    coalesce(sum(premium * k), 0)::DOUBLE AS fact_premium
FROM policy_history
JOIN (SELECT *, customer_rows * flag_rows AS k FROM snapshot_row_counts)
    USING (customer_id, snapshot_month)
GROUP BY snapshot_month, currency
