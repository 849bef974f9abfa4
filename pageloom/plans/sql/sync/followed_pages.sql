SELECT *
FROM pages_by_run JOIN catalog_eras USING (table_id)
WHERE in_latest AND (NOT in_first OR is_early OR is_past_early_run)
QUALIFY row_number() OVER (
    PARTITION BY table_name, page_id
    ORDER BY last_edited_time DESC, fetch_id DESC,
             page_no DESC NULLS LAST, pos DESC, table_id DESC, workbook_id DESC) = 1
