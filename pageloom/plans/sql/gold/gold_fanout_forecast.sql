WITH sizes AS (
    SELECT page_id AS RolesID, product(len(items))::BIGINT AS combinations
    FROM page_cells JOIN entity_columns USING (table_name, column_name, kind)
    WHERE table_name = 'Roles'
    GROUP BY ALL
)
SELECT RolesID AS role_id, workbook_id, coalesce(combinations, 1) AS combinations,
       count(*) AS gold_rows, count(*) > 100 AS over_limit
FROM gold_roles
LEFT JOIN student_bridge USING (workbook_id)
LEFT JOIN sizes USING (RolesID)
GROUP BY ALL
