SELECT *
FROM pages_past_checkpoint
WHERE is_early
QUALIFY row_number() OVER (
    PARTITION BY table_name, page_id
    ORDER BY last_edited_time DESC, fetch_id DESC,
             page_no DESC NULLS LAST, pos DESC, table_id DESC, workbook_id DESC) = 1
