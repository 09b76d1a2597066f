WITH fields AS (
    SELECT 'customer' AS feed, line_no, column_name, value
    FROM (SELECT * EXCLUDE (one) FROM (SELECT 1 AS one) LEFT JOIN customer_feed ON true)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (file_name, line_no, arrived_at)))
    )
    UNION ALL
    SELECT 'policy', line_no, column_name, value
    FROM (SELECT * EXCLUDE (one) FROM (SELECT 1 AS one) LEFT JOIN policy_feed ON true)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (file_name, line_no, arrived_at)))
    )
    UNION ALL
    SELECT 'flag', line_no, column_name, value
    FROM (SELECT * EXCLUDE (one) FROM (SELECT 1 AS one) LEFT JOIN flag_feed ON true)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (file_name, line_no, arrived_at)))
    )
),
commonest AS (
    SELECT feed, column_name, value AS top_value, count(*) AS top_rows
    FROM fields
    WHERE trim(value, ' ') <> ''
    GROUP BY feed, column_name, value
    QUALIFY row_number() OVER (PARTITION BY feed, column_name ORDER BY count(*) DESC, value) = 1
)
SELECT
    feed, column_name,
    count(line_no) AS row_count,
    count(line_no) FILTER (value IS NULL) AS null_rows,
    count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
    count(DISTINCT value) AS distinct_values,
    max(length(value))::INT AS max_length,
    any_value(top_value) AS top_value,
    coalesce(any_value(top_rows), 0) AS top_rows
FROM fields
LEFT JOIN commonest USING (feed, column_name)
GROUP BY feed, column_name
