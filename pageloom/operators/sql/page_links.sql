-- One row per item of every relation column.
SELECT table_name, page_id, column_name, workbook_id,
       generate_subscripts(items, 1)::INTEGER - 1 AS pos,
       unnest(items) AS target_id
FROM page_cells
WHERE kind = 'relation'
