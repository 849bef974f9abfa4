SELECT source_id AS parent_id, fetch_id, page_no, pos, is_first_fetch, is_latest_fetch,
       item ->> 'id' AS block_id,
       item ->> 'type' AS block_type,
       (item ->> 'has_children')::BOOLEAN AS has_children,
       CASE block_type WHEN 'child_page' THEN item ->> '$.child_page.title'
                       WHEN 'child_database' THEN item ->> '$.child_database.title' END AS title
FROM accepted_items
WHERE origin = 'block'
