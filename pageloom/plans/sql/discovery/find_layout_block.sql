SELECT DISTINCT workbook_id, layout_id FROM walks WHERE era = 'latest'
