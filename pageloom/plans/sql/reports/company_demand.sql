WITH companies AS (
    SELECT CompaniesID, workbook_id,
           lower(regexp_replace(CompaniesName, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'))
               AS company_key
    FROM gold_companies
)
SELECT company_key,
       count(DISTINCT CompaniesID) AS company_pages,
       count(DISTINCT companies.workbook_id) AS workbooks,
       count(DISTINCT opening.page_id) AS roles,
       count(DISTINCT step.page_id) FILTER (WHERE step.table_name = 'Interviews') AS interviews,
       count(DISTINCT step.page_id) FILTER (WHERE step.table_name = 'Offers') AS offers
FROM companies
LEFT JOIN page_links AS opening
       ON opening.table_name = 'Roles' AND opening.column_name = 'Company'
      AND opening.target_id = CompaniesID
LEFT JOIN page_links AS step ON step.column_name = 'Role' AND step.target_id = opening.page_id
WHERE company_key <> ''
GROUP BY ALL
