SELECT PeopleID, gold_people.workbook_id, PeopleName, person.texts['rich_text Notes'] AS Notes_x,
       Affiliated_Companies, CompaniesID, firm.name AS CompaniesName,
       firm.texts['rich_text Notes'] AS Notes_y
FROM gold_people
JOIN flat_pages AS person ON person.table_name = 'People' AND person.page_id = PeopleID
LEFT JOIN flat_pages AS firm ON firm.table_name = 'Companies' AND firm.page_id = CompaniesID
