-- Reads: first_run_pages as current_pages
SELECT * EXCLUDE (doc) FROM gold_main_columns
