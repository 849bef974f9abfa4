SELECT *
FROM table_pages
QUALIFY row_number() OVER (
    PARTITION BY table_name, page_id ORDER BY last_edited_time DESC, fetch_id DESC) = 1
