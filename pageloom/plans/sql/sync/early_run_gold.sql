-- Reads: early_run_pages as current_pages
SELECT * FROM gold_main_columns
