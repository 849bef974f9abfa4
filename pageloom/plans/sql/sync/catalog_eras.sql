-- The extracted rows of the first and of the latest catalog.
SELECT workbook_id, table_id, table_name,
       bool_or(era = 'first') AS in_first, bool_or(era = 'latest') AS in_latest
FROM walks
WHERE pos IS NOT NULL AND table_name IS DISTINCT FROM 'LeetCode Problems'
GROUP BY ALL
