SELECT workbook_id, (last_edited_time AT TIME ZONE 'UTC')::DATE AS edit_day,
       count(*) AS edits, count(DISTINCT page_id) AS pages_edited,
       min(last_edited_time) AS first_edit, max(last_edited_time) AS last_edit
FROM (SELECT DISTINCT workbook_id, page_id, last_edited_time FROM table_pages)
GROUP BY ALL
