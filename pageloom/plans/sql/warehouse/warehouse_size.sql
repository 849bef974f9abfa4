SELECT count(*) AS table_rows,
       (SELECT count(*) FROM warehouse_types)::INTEGER AS table_columns,
       count(DISTINCT load_id) AS loads
FROM warehouse_rows
