-- The stored pages, and the tagged ones that are past the checkpoints of earlier runs.
SELECT *, true AS is_early FROM table_pages
UNION ALL BY NAME
SELECT *
FROM pages_by_run JOIN tables_to_extract USING (table_id) LEFT JOIN sync_checkpoints USING (table_id)
WHERE edited_after IS NULL OR last_edited_time > edited_after
