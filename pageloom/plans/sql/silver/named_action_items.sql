SELECT id, created_time, last_edited_time, workbook_id, Name, Assigned_By, Due_Date, Done
FROM silver_action_items
WHERE Name IS NOT NULL
