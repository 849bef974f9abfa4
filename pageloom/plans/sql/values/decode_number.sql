SELECT table_name, page_id, column_name, workbook_id, number AS value
FROM page_cells
WHERE kind = 'number'
