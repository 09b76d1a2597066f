-- uses: landed_feed_lines
SELECT
    file_path, feed,
    count(*) FILTER (NOT is_header) AS data_lines,
    count(problem) FILTER (NOT is_header) AS bad_lines,
    if(bad_lines > 0, 'refused', 'staged') AS outcome,
    if(bad_lines > 0, 0, data_lines) AS staged_rows
FROM landed_feed_lines
GROUP BY file_path, feed
