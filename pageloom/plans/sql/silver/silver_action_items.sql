SELECT page_id AS id, workbook_id, created_time, last_edited_time, name AS Name,
       texts['rich_text Description'] AS Description,
       texts['select Priority'] AS Priority,
       texts['url Link'] AS Link,
       flags['checkbox Done'] AS Done,
       texts['date Due_Date'] AS Due_Date,
       numbers['number Effort_Hours'] AS Effort_Hours,
       texts['people Assigned_By'] AS Assigned_By,
       texts['relation Exercise'] AS Exercise,
       texts['files Attachments'] AS Attachments
FROM flat_pages
WHERE table_name = 'Action Items'
