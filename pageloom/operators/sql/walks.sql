-- Each assigned workbook's way to its tables, by the first and by the latest listings.
WITH edges AS (
    SELECT 'first' AS era, * FROM listed_blocks WHERE is_first_fetch
    UNION ALL
    SELECT 'latest' AS era, * FROM listed_blocks WHERE is_latest_fetch
), layouts AS (
    SELECT era, workbook_id, block_id AS layout_id
    FROM workbooks_in_use JOIN edges ON parent_id = workbook_id
    WHERE block_type = 'column_list' AND has_children
    QUALIFY row_number() OVER (PARTITION BY era, workbook_id ORDER BY page_no DESC, pos DESC) = 1
), matches AS (
    SELECT * FROM edges
    WHERE block_type = 'child_page' AND title = 'Source Data'
    QUALIFY row_number() OVER (PARTITION BY era, parent_id, page_no ORDER BY pos) = 1
), source_pages AS (
    SELECT layouts.era, workbook_id, matches.block_id AS source_page_id
    FROM layouts
    JOIN edges AS part ON part.era = layouts.era AND part.parent_id = layout_id
    JOIN matches ON matches.era = layouts.era AND matches.parent_id = part.block_id
    QUALIFY row_number() OVER (
        PARTITION BY layouts.era, workbook_id
        ORDER BY part.page_no DESC, part.pos DESC, matches.page_no DESC) = 1
), table_blocks AS (
    SELECT era, parent_id AS source_page_id, page_no, pos, block_id AS table_id, title AS table_name
    FROM edges WHERE block_type = 'child_database'
)
SELECT *
FROM layouts
LEFT JOIN source_pages USING (era, workbook_id)
LEFT JOIN table_blocks USING (era, source_page_id)
