WITH items AS (
    SELECT workbook_id,
           unnest(list_distinct(lists['people Assigned_By'])) AS assigner,
           flags['checkbox Done'] IS NOT true AS is_open,
           left(texts['date Due_Date'], 10) AS due_day
    FROM flat_pages WHERE table_name = 'Action Items'
)
SELECT assigner, count(*) AS assigned_items, count(DISTINCT workbook_id) AS workbooks,
       count(*) FILTER (WHERE is_open) AS open_items,
       count(*) FILTER (WHERE is_open AND due_day < '2024-06-03') AS overdue_items,
       min(due_day) FILTER (WHERE is_open AND due_day < '2024-06-03') AS oldest_due_day
FROM items
GROUP BY ALL
