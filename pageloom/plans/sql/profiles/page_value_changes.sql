-- Reads: readable_versions as current_pages
WITH cells AS (
    SELECT table_name, page_id, version_no, column_name, shown, number, flag
    FROM page_cells JOIN current_pages USING (table_name, page_id, last_edited_time)
)
SELECT table_name, page_id, last_edited_time AS edited_at, column_name,
       was.shown AS old_text, now.shown AS new_text,
       was.number AS old_number, now.number AS new_number,
       was.flag AS old_flag, now.flag AS new_flag
FROM (SELECT * REPLACE (version_no + 1 AS version_no) FROM cells) AS was
FULL JOIN cells AS now USING (table_name, page_id, version_no, column_name)
JOIN current_pages USING (table_name, page_id, version_no)
WHERE version_no > 1
  AND (old_text, old_number, old_flag) IS DISTINCT FROM (new_text, new_number, new_flag)
