-- The district dimension, placeholders included.
-- uses: build_master_dimensions
SELECT code AS geo_code, top_name AS department, parent_name AS province, member_name AS district
FROM build_master_dimensions
WHERE dimension_name = 'district'
