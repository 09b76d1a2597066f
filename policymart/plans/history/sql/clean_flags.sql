-- uses: cleansed_flag_rows
SELECT file_name, line_no, * EXCLUDE (file_name, line_no, arrived_at)
FROM cleansed_flag_rows
