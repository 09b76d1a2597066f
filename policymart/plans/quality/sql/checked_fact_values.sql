-- Every value of every distinct fact row, with the rules of its column and whether it breaks them.
-- uses: fact, fact_column_rules, build_master_dimensions, code_members, build_month_calendar
WITH distinct_rows AS (
    SELECT COLUMNS(*)::VARCHAR, snapshot_month AS fact_month, count(*) AS copies
    FROM fact
    GROUP BY ALL
),
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM distinct_rows),
members AS (
    SELECT replace(dimension_name, 'district', 'geo') || '_code' AS column_name, code AS value
    FROM build_master_dimensions
    UNION ALL
    SELECT
        dimension_name || CASE
            WHEN dimension_name = 'sex' THEN '' WHEN dimension_name LIKE '%band' THEN '_id'
            ELSE '_code'
        END,
        code
    FROM code_members
    UNION ALL
    SELECT 'snapshot_month', snapshot_month FROM build_month_calendar
)
SELECT
    row_id, fact_month, copies, column_name, value, is_required,
    coalesce(length(value) > max_width, false) AS is_too_long,
    value IS NOT NULL AND is_member IS NULL AND column_name IN (SELECT column_name FROM members)
        AS is_orphan
FROM (
    FROM numbered UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, fact_month, copies)))
    )
)
JOIN fact_column_rules USING (column_name)
LEFT JOIN (SELECT *, true AS is_member FROM members) USING (column_name, value)
