SELECT workbook_id,
       exercises.table_id AS exercises_table_id,
       exercise.page_id AS exercise_page_id,
       inside.table_id
FROM find_direct_tables AS exercises
LEFT JOIN find_page_by_title AS exercise ON exercise.table_id = exercises.table_id
LEFT JOIN find_first_table AS inside ON inside.page_id = exercise.page_id
WHERE table_name = 'Exercises'
