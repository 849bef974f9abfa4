SELECT workbook_id, source_page_id, page_no, pos, table_id, table_name
FROM walks
WHERE era = 'latest' AND pos IS NOT NULL
