SELECT link.table_name, link.page_id, column_name, pos, link.workbook_id, target_id,
       min(target.table_name) AS target_table,
       CASE bool_or(target.workbook_id = link.workbook_id)
            WHEN true THEN 'local' WHEN false THEN 'foreign' ELSE 'dangling' END AS link_state
FROM page_links AS link LEFT JOIN current_pages AS target ON target.page_id = target_id
GROUP BY ALL
