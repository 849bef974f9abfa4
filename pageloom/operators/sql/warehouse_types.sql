SELECT lower(column_name) AS field_name,
       CASE WHEN column_type = 'VARCHAR' THEN 'text'
            WHEN column_type = 'BOOLEAN' THEN 'flag'
            WHEN column_type LIKE '%[]' THEN 'list'
            ELSE 'number' END AS field_type
FROM (DESCRIBE warehouse_rows)
