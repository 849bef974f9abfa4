SELECT table_name, page_id, column_name, workbook_id, flag AS value
FROM page_cells
WHERE kind = 'checkbox'
