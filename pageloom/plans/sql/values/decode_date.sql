SELECT table_name, page_id, column_name, workbook_id, shown AS value
FROM page_cells
WHERE kind = 'date'
