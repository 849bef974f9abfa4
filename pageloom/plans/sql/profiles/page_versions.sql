SELECT *, min(fetch_id) OVER (PARTITION BY table_name, page_id, last_edited_time) AS first_fetch_id
FROM table_pages
QUALIFY row_number() OVER (
    PARTITION BY table_name, page_id, last_edited_time ORDER BY fetch_id DESC) = 1
