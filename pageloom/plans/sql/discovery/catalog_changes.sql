WITH named AS (
    SELECT era, workbook_id, table_id, min(table_name) AS table_name
    FROM walks WHERE pos IS NOT NULL GROUP BY ALL
)
SELECT workbook_id, table_id,
       CASE WHEN was.era IS NULL THEN 'added'
            WHEN now.era IS NULL THEN 'removed'
            WHEN was.table_name IS DISTINCT FROM now.table_name THEN 'renamed' END AS change_type,
       was.table_name AS old_name,
       now.table_name AS new_name
FROM (SELECT * FROM named WHERE era = 'first') AS was
FULL JOIN (SELECT * FROM named WHERE era = 'latest') AS now USING (workbook_id, table_id)
WHERE change_type IS NOT NULL
