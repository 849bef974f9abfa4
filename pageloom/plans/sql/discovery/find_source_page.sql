SELECT DISTINCT workbook_id, source_page_id
FROM walks
WHERE era = 'latest' AND source_page_id IS NOT NULL
