SELECT student_id, CompaniesID, StudentName, CompaniesName,
       count(DISTINCT page_id) AS roles, max(last_edited_time) AS latest_role_edit
FROM student_bridge
JOIN current_pages USING (workbook_id)
JOIN page_links USING (table_name, page_id)
JOIN gold_companies ON CompaniesID = target_id
WHERE table_name = 'Roles' AND column_name = 'Company'
GROUP BY ALL
