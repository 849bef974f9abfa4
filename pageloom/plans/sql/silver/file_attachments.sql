SELECT table_name, page_id, column_name, pos, workbook_id,
       item ->> 'name' AS file_name,
       item ->> 'type' AS file_type,
       item ->> ('$.' || file_type || '.url') AS url
FROM (SELECT *, generate_subscripts(payload -> '$[*]', 1)::INTEGER - 1 AS pos,
             unnest(payload -> '$[*]') AS item
      FROM page_cells WHERE kind = 'files')
