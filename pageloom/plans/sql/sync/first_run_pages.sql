SELECT *
FROM tagged_pages
QUALIFY row_number() OVER (
    PARTITION BY table_name, page_id
    ORDER BY last_edited_time DESC, fetch_id DESC,
             page_no DESC, pos DESC, table_id DESC, workbook_id DESC) = 1
