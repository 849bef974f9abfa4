SELECT page_id AS CompaniesID, created AS Companies_created_time,
       edited AS Companies_last_edited_time, workbook_id, name AS CompaniesName,
       texts['rich_text Why_its_interesting'] AS CompaniesWhy_its_interesting
FROM flat_pages
WHERE table_name = 'Companies'
