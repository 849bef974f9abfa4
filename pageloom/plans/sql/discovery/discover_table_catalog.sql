SELECT DISTINCT workbook_id, table_id, table_name FROM list_child_tables
