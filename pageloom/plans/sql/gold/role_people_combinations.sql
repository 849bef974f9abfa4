SELECT page_id AS id, workbook_id, Contacts, Hiring_Manager, Recruiters
FROM flat_pages,
     unnest(coalesce(lists['relation Contacts'], [NULL])) AS a(Contacts),
     unnest(coalesce(lists['relation Hiring_Manager'], [NULL])) AS b(Hiring_Manager),
     unnest(coalesce(lists['relation Recruiters'], [NULL])) AS c(Recruiters)
WHERE table_name = 'Roles'
