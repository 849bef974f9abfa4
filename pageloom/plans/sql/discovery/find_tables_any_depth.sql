WITH RECURSIVE reached(workbook_id, block_id, trail) AS (
    SELECT workbook_id, workbook_id, [workbook_id] FROM workbooks_in_use
    UNION
    SELECT workbook_id, child.block_id, list_append(trail, child.block_id)
    FROM reached JOIN children AS child ON child.parent_id = reached.block_id
    WHERE block_type IS DISTINCT FROM 'child_database' AND NOT list_contains(trail, child.block_id)
), found AS (
    SELECT workbook_id, child.block_id AS table_id, title AS table_name,
           min(len(trail))::INTEGER AS depth
    FROM reached JOIN children AS child ON child.parent_id = reached.block_id
    WHERE block_type = 'child_database'
    GROUP BY ALL
)
SELECT found.*, listed.workbook_id IS NOT NULL AS in_catalog
FROM found
LEFT JOIN discover_table_catalog AS listed USING (workbook_id, table_id, table_name)
