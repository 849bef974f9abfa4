SELECT workbook_id, table_name, pages.*
FROM scan_landed_pages AS pages JOIN tables_to_extract USING (table_id)
