-- Reads: page_versions as current_pages
SELECT table_name, page_id,
       last_edited_time AS valid_from,
       lead(last_edited_time) OVER by_time AS valid_to,
       row_number() OVER by_time::INTEGER AS version_no,
       workbook_id, label, first_fetch_id,
       min(first_fetch_id) OVER (by_time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
           < first_fetch_id AS landed_late
FROM flat_pages
WINDOW by_time AS (PARTITION BY table_name, page_id ORDER BY last_edited_time)
