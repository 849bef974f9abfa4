SELECT table_name, page_id, coalesce(column_name, '') AS column_name,
       pages.workbook_id, created_time, pages.last_edited_time,
       shown AS text_value, number AS number_value, flag AS flag_value
FROM current_pages AS pages
LEFT JOIN (SELECT * FROM page_cells
           WHERE column_name NOT IN ('id', 'created_time', 'last_edited_time', 'workbook_id'))
    USING (table_name, page_id)
WHERE table_name <> 'LeetCode Problems'
