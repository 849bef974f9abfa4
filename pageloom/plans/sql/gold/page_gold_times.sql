SELECT table_name, page_id, created AS created_time, edited AS last_edited_time FROM flat_pages
