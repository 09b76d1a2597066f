WITH listed AS (
    SELECT 'district' AS dimension_name, geo_code AS code, district AS member_name,
        province AS parent_name, department AS top_name
    FROM district_master
    UNION ALL
    SELECT 'segment', segment_code, segment_name, segment_group, NULL FROM segment_master
    UNION ALL
    SELECT 'agency', agency_code, agency_name, NULL, NULL FROM agency_master
    UNION ALL
    SELECT 'product', product_code, product_name, NULL, NULL FROM product_master
),
placeholders (dimension_name, code, member_name, parent_name, top_name) AS (
    SELECT 'district', unnest(['01', '0810003', '0811000', '0810006']), '', '', ''
    UNION ALL
    SELECT 'segment', '999999', 'SEGMENTO FALTANTE EN EMPRESAS', 'EMPRESAS', NULL
)
SELECT *, false AS is_placeholder FROM listed
UNION ALL
SELECT *, true FROM placeholders ANTI JOIN listed USING (dimension_name, code)
