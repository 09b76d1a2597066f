-- uses: build_master_dimensions, fact
WITH later (dimension_name, code, new_member, new_parent, new_top, is_listed) AS (
    SELECT 'district', geo_code, district, province, department, true FROM district_master_next
    UNION ALL
    SELECT 'segment', segment_code, segment_name, segment_group, NULL, true FROM segment_master_next
    UNION ALL
    SELECT 'agency', agency_code, agency_name, NULL, NULL, true FROM agency_master_next
    UNION ALL
    SELECT 'product', product_code, product_name, NULL, NULL, true FROM product_master_next
),
uses AS (
    SELECT
        unnest(['district', 'segment', 'agency', 'product']) AS dimension_name,
        unnest([geo_code, segment_code, agency_code, product_code]) AS code
    FROM fact
)
SELECT
    dimension_name, code,
    if(is_listed, new_member, stored.member_name) AS member_name,
    if(is_listed, new_parent, stored.parent_name) AS parent_name,
    if(is_listed, new_top, stored.top_name) AS top_name,
    if(is_listed, false, stored.is_placeholder) AS is_placeholder,
    CASE
        WHEN stored.is_placeholder IS NULL THEN 'added'
        WHEN is_listed THEN if(
            stored.is_placeholder OR new_member IS DISTINCT FROM stored.member_name
                OR new_parent IS DISTINCT FROM stored.parent_name
                OR new_top IS DISTINCT FROM stored.top_name,
            'updated', 'unchanged')
        WHEN row_count > 0 OR dimension_name = 'segment' AND code = '999999'
            OR dimension_name = 'district' AND code IN ('01', '0810003', '0811000', '0810006')
            THEN 'retained'
        ELSE 'removed'
    END AS change_kind,
    coalesce(row_count, 0) AS fact_rows
FROM build_master_dimensions AS stored
FULL JOIN later USING (dimension_name, code)
LEFT JOIN (SELECT *, count(*) AS row_count FROM uses GROUP BY ALL) USING (dimension_name, code)
