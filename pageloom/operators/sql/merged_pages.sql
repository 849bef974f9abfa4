-- The newest of the stored and the tagged pages.
SELECT *,
       max(last_edited_time) FILTER (WHERE NOT landed) OVER (PARTITION BY table_name, page_id)
           AS stored_time
FROM (SELECT *, false AS landed FROM table_pages
      UNION ALL BY NAME
      SELECT *, true AS landed FROM tagged_pages)
QUALIFY row_number() OVER (
    PARTITION BY table_name, page_id
    ORDER BY last_edited_time DESC, fetch_id DESC, landed DESC,
             page_no DESC, pos DESC, table_id DESC, workbook_id DESC) = 1
