-- Reads: first_run_pages as current_pages
SELECT * FROM gold_page_summary
