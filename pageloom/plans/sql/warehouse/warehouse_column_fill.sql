WITH counts AS (
    SELECT entity AS token, count(*) AS entity_rows, count(COLUMNS(*))
    FROM warehouse_rows GROUP BY warehouse_rows.entity
)
SELECT token AS entity, column_name, filled_rows, entity_rows,
       filled_rows / entity_rows AS fill_rate,
       (SELECT count(*) FROM warehouse_rows) AS table_rows,
       (SELECT count(*) FROM warehouse_types)::INTEGER AS table_columns
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (token, entity_rows))
      INTO NAME column_name VALUE filled_rows)
WHERE filled_rows > 0
