WITH counts AS (SELECT workbook_id, count(*) AS found FROM discover_table_catalog GROUP BY ALL)
SELECT DISTINCT workbook_id, layout_id, source_page_id,
       coalesce(found, 0) AS table_count,
       CASE WHEN workbook_id NOT IN (SELECT workbook_id FROM workbooks_in_use) THEN 'unassigned'
            WHEN layout_id IS NULL THEN 'no_layout'
            WHEN source_page_id IS NULL THEN 'no_source_page'
            WHEN found IS NULL THEN 'no_tables'
            ELSE 'found' END AS outcome
FROM workbooks
LEFT JOIN find_layout_block USING (workbook_id)
LEFT JOIN find_source_page USING (workbook_id)
LEFT JOIN counts USING (workbook_id)
