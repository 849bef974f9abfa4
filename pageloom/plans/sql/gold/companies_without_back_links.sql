SELECT page_id AS id, created_time, last_edited_time, workbook_id, name AS Name,
       texts['rich_text Why_its_interesting'] AS Why_its_interesting
FROM flat_pages
WHERE table_name = 'Companies'
