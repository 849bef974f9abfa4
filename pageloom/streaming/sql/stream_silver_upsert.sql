SELECT table_name, page_id, workbook_id, last_edited_time, fetch_id, label,
       coalesce(column_count, 0)::INTEGER AS column_count
FROM flat_pages
