-- uses: build_master_dimensions
WITH uses AS (
    SELECT
        unnest(['agency', 'segment', 'district']) AS dimension_name,
        unnest([agency_code, segment_code, geo_code]) AS code, customer_id, snapshot_month
    FROM customer_history
    UNION ALL
    SELECT 'product', product_code, customer_id, snapshot_month FROM policy_history
)
SELECT
    dimension_name, code, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
    min(snapshot_month) AS first_month, max(snapshot_month) AS last_month
FROM uses
ANTI JOIN (FROM build_master_dimensions WHERE NOT is_placeholder) USING (dimension_name, code)
WHERE code IS NOT NULL
GROUP BY dimension_name, code
