SELECT * FROM landed_pages JOIN tables_to_extract USING (table_id)
