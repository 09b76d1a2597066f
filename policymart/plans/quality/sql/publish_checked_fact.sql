-- uses: checked_fact_values
WITH verdicts AS (
    SELECT
        fact_month, copies,
        bool_or(is_too_long OR is_required AND value IS NULL) AS breaks_column_rule,
        bool_or(is_orphan) AS has_orphan
    FROM checked_fact_values
    GROUP BY row_id, fact_month, copies
)
SELECT
    fact_month AS snapshot_month,
    sum(if(breaks_column_rule OR has_orphan, 0, copies))::BIGINT AS published_rows,
    sum(if(breaks_column_rule OR has_orphan, copies, 0))::BIGINT AS held_rows,
    sum(if(breaks_column_rule, copies, 0))::BIGINT AS column_faults,
    sum(if(has_orphan, copies, 0))::BIGINT AS reference_faults
FROM verdicts
GROUP BY fact_month
