SELECT DISTINCT workbook_id
FROM workbooks
WHERE NOT contains(coalesce(try(properties ->> '$.Title.title[0].plain_text'), ''), 'Unassigned')
