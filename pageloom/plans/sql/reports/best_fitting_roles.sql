WITH local_links AS (
    SELECT * FROM known_links WHERE workbook_id = target_workbook_id
), pairs AS (
    SELECT page_id AS role_id, target_id AS requirement_id FROM local_links
    WHERE (table_name, column_name, target_table)
        = ('Roles', 'Requirements_Satisfied_by_Role', 'Requirements')
    UNION
    SELECT target_id, page_id FROM local_links
    WHERE (table_name, column_name, target_table) = ('Requirements', 'Roles_Satisfying', 'Roles')
), totals AS (
    SELECT workbook_id, count(*) AS requirements
    FROM current_pages WHERE table_name = 'Requirements' GROUP BY ALL
)
SELECT workbook_id,
       row_number() OVER (PARTITION BY workbook_id ORDER BY satisfied DESC, role_id)::INTEGER
           AS fit_rank,
       role_id, texts['title Title'] AS Title, satisfied, satisfied / requirements AS coverage
FROM (SELECT role_id, count(*) AS satisfied FROM pairs GROUP BY ALL)
JOIN flat_pages ON table_name = 'Roles' AND page_id = role_id
JOIN totals USING (workbook_id)
QUALIFY fit_rank <= 3
