SELECT *
FROM landed_pages JOIN find_direct_tables USING (table_id)
QUALIFY row_number() OVER (
    PARTITION BY workbook_id, table_name, page_id
    ORDER BY last_edited_time DESC, fetch_id DESC, page_no DESC, pos DESC) = 1
