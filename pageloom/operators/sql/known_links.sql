-- The different links that lead to a current page, with that page's table.
SELECT DISTINCT link.table_name, link.page_id, link.column_name, link.workbook_id, link.target_id,
       target.table_name AS target_table, target.workbook_id AS target_workbook_id
FROM page_links AS link
JOIN current_pages AS target ON target.page_id = link.target_id
