SELECT parent_id AS workbook_id, block_id AS table_id, title AS table_name
FROM children
WHERE block_type = 'child_database' AND title IN ('Exercises', 'Action Items')
  AND parent_id IN (SELECT workbook_id FROM workbooks)
QUALIFY row_number() OVER (PARTITION BY parent_id, title ORDER BY page_no DESC, pos DESC) = 1
