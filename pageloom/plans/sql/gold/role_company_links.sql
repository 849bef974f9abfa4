SELECT page_id AS id, workbook_id, unnest(coalesce(lists['relation Company'], [NULL])) AS Company
FROM flat_pages
WHERE table_name = 'Roles'
