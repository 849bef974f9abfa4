WITH pages AS (
    SELECT *, false AS refreshed FROM current_pages
    UNION ALL BY NAME
    SELECT *, true AS refreshed FROM merged_pages
)
SELECT table_name, count(*) AS pages, count(DISTINCT workbook_id) AS workbooks,
       max(last_edited_time) AS latest_edit, refreshed
FROM pages
WHERE refreshed = (table_name IN ('Roles', 'Companies', 'Resumes & Profiles'))
GROUP BY ALL
