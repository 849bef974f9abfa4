SELECT parent_id,
       row_number() OVER (PARTITION BY parent_id ORDER BY page_no, pos)::INTEGER - 1 AS child_no,
       fetch_id, page_no, block_id, block_type, has_children, title
FROM children
