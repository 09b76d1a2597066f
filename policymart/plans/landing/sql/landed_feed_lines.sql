-- Every line of the feed files directly in the landing folder, cut into its fields.
SELECT
    file_path, line_no, feed, fields,
    line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
    len(fields) AS field_count,
    list_max([length(field) FOR field IN fields]) AS longest_field,
    CASE
        WHEN field_count <> expected_fields THEN 'field_count'
        WHEN longest_field > 50 THEN 'too_long'
    END AS problem
FROM (SELECT *, string_split(line_text, ';') AS fields FROM landing_lines)
JOIN (
    VALUES
        ('customer', 'BD_CLIENTE*.csv', 10),
        ('policy', 'BD_TB_SEGURO*.csv', 10),
        ('flag', 'TB_PRODUCTOS_FINANCIEROS*.csv', 8)
) layouts (feed, pattern, expected_fields) ON lower(file_path) GLOB lower(pattern)
WHERE NOT contains(file_path, '/')
