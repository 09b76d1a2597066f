WITH keyed AS (
    SELECT 'customer_history' AS table_name, customer_id AS key_code, snapshot_month,
        to_json(t)::VARCHAR AS whole_row
    FROM customer_history t
    UNION ALL
    SELECT 'flag_history', customer_id, snapshot_month, to_json(t)::VARCHAR FROM flag_history t
    UNION ALL
    SELECT 'agency_master', agency_code, '', to_json(t)::VARCHAR FROM agency_master t
    UNION ALL
    SELECT 'segment_master', segment_code, '', to_json(t)::VARCHAR FROM segment_master t
    UNION ALL
    SELECT 'district_master', geo_code, '', to_json(t)::VARCHAR FROM district_master t
    UNION ALL
    SELECT 'product_master', product_code, '', to_json(t)::VARCHAR FROM product_master t
)
SELECT
    table_name, key_code, snapshot_month, count(*) AS row_count,
    count(DISTINCT whole_row) AS distinct_rows
FROM keyed
GROUP BY table_name, key_code, snapshot_month
HAVING count(*) > 1 OR key_code IS NULL OR snapshot_month IS NULL
