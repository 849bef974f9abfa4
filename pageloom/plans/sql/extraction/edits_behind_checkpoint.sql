SELECT table_name, page_id, landed.workbook_id, table_id, landed.last_edited_time,
       stored.last_edited_time AS stored_edit,
       (epoch_us(edited_after) - epoch_us(landed.last_edited_time)) / 1e6 AS seconds_behind
FROM first_run_pages AS landed
JOIN sync_checkpoints USING (table_id)
LEFT JOIN current_pages AS stored USING (table_name, page_id)
WHERE seconds_behind >= 0 AND (stored_edit >= landed.last_edited_time) IS NOT true
