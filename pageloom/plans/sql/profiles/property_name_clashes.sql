WITH page_columns AS (
    SELECT workbook_id, table_name, page_id, column_name, count(*) AS givers
    FROM page_properties WHERE supported GROUP BY ALL
), findings AS (
    SELECT *, 'cleaned' AS reason FROM page_columns WHERE givers > 1
    UNION ALL
    SELECT *, 'system' FROM page_columns
    WHERE column_name IN ('id', 'created_time', 'last_edited_time', 'workbook_id')
    UNION ALL
    SELECT *, 'case' FROM page_columns
    QUALIFY count(*) OVER (
        PARTITION BY table_name, page_id,
            translate(column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) > 1
)
SELECT workbook_id, table_name, column_name, reason, count(*) AS pages FROM findings GROUP BY ALL
