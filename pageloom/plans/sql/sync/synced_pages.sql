-- The stored pages, overlaid with those edited strictly after their checkpoint.
SELECT *
FROM (SELECT *, false AS landed FROM table_pages
      UNION ALL BY NAME
      SELECT *, true AS landed
      FROM tagged_pages LEFT JOIN sync_checkpoints USING (table_id)
      WHERE edited_after IS NULL OR last_edited_time > edited_after)
QUALIFY row_number() OVER (
    PARTITION BY table_name, page_id
    ORDER BY last_edited_time DESC, fetch_id DESC, landed DESC,
             page_no DESC, pos DESC, table_id DESC, workbook_id DESC) = 1
