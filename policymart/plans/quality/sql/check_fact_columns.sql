-- uses: fact_column_rules, checked_fact_values
SELECT
    column_name, is_required, max_width,
    coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
    sum(if(is_too_long, copies, 0))::BIGINT AS too_long_rows,
    too_long_rows = 0 AND (null_rows = 0 OR NOT is_required) AS passed
FROM fact_column_rules
LEFT JOIN checked_fact_values USING (column_name, is_required)
GROUP BY column_name, is_required, max_width
