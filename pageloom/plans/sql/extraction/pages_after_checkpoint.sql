SELECT pages.*
FROM scan_landed_pages AS pages LEFT JOIN sync_checkpoints USING (table_id)
WHERE edited_after IS NULL OR last_edited_time > edited_after
