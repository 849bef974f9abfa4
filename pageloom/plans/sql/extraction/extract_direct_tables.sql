-- Reads: newest_direct_pages as current_pages
SELECT workbook_id, table_name, page_id, table_id, created_time, last_edited_time, name AS Name,
       if(table_name = 'Exercises', texts['select Progress'], NULL) AS Progress,
       if(table_name = 'Action Items', texts['people Assigned_By'], NULL) AS Assigned_By,
       if(table_name = 'Action Items', texts['date Due_Date'], NULL) AS Due_Date,
       if(table_name = 'Action Items', flags['checkbox Done'], NULL) AS Done
FROM flat_pages
