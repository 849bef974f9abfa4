WITH expanded AS (
    SELECT page_id AS RequirementsID, created AS Requirements_created_time,
           edited AS Requirements_last_edited_time, workbook_id, name AS RequirementsName,
           Companies_Satisfying, Roles_Satisfying
    FROM flat_pages,
         unnest(coalesce(lists['relation Companies_Satisfying'], [NULL])) AS a(Companies_Satisfying),
         unnest(coalesce(lists['relation Roles_Satisfying'], [NULL])) AS b(Roles_Satisfying)
    WHERE table_name = 'Requirements'
)
SELECT expanded.*, page_id AS RolesID, texts['title Title'] AS RolesSatisfyingTitle,
       CompaniesID, CompaniesName AS CompaniesSatisfyingName
FROM expanded
LEFT JOIN flat_pages ON table_name = 'Roles' AND page_id = Roles_Satisfying
LEFT JOIN gold_companies ON CompaniesID = Companies_Satisfying
