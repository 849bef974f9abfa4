SELECT workbook_id, table_name, pages.*
FROM pages_after_checkpoint AS pages JOIN tables_to_extract USING (table_id)
