-- uses: landed_feed_lines
SELECT
    file_path, line_no, feed, problem,
    field_count::INT AS field_count, longest_field::INT AS longest_field
FROM landed_feed_lines
WHERE NOT is_header AND problem IS NOT NULL
