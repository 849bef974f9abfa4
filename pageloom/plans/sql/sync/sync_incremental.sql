-- Reads: synced_pages as current_pages
SELECT * FROM gold_page_summary
