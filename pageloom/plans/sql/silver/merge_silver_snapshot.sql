-- Reads: merged_pages as current_pages
SELECT table_name, page_id, workbook_id, last_edited_time, fetch_id, label,
       CASE WHEN NOT landed THEN 'kept'
            WHEN stored_time IS NULL THEN 'inserted'
            WHEN last_edited_time > stored_time THEN 'updated'
            ELSE 'rewritten' END AS outcome
FROM flat_pages
