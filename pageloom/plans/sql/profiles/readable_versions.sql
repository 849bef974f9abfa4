SELECT *, dense_rank() OVER (PARTITION BY table_name, page_id ORDER BY last_edited_time) AS version_no
FROM table_pages
WHERE try(json_type(properties)) = 'OBJECT'
QUALIFY row_number() OVER (
    PARTITION BY table_name, page_id, last_edited_time ORDER BY fetch_id DESC) = 1
