SELECT person.page_id AS PeopleID, created AS People_created_time, edited AS People_last_edited_time,
       person.workbook_id, name AS PeopleName, Affiliated_Companies,
       CompaniesID, CompaniesName AS AffiliatedCompanyName
FROM (SELECT *, unnest(coalesce(lists['relation Affiliated_Companies'], [NULL])) AS Affiliated_Companies
      FROM flat_pages WHERE table_name = 'People') AS person
LEFT JOIN gold_companies ON CompaniesID = Affiliated_Companies
