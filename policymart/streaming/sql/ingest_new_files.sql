-- uses: import_history_tables
-- after reload: import_history_tables
SELECT * FROM reloaded_import_history_tables
UNION ALL
SELECT *
FROM import_history_tables
ANTI JOIN reloaded_import_history_tables USING (table_name, snapshot_month)
