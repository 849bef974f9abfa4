SELECT * EXCLUDE (is_latest_fetch, properties) FROM landed_pages
