SELECT workbook_id, table_name, page_id, StudentUniversalID, StudentName
FROM current_pages LEFT JOIN student_bridge USING (workbook_id)
