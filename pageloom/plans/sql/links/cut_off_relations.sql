SELECT table_name, page_id, column_name, workbook_id, json_array_length(payload)::INTEGER AS listed
FROM page_cells
WHERE kind = 'relation' AND (property ->> 'has_more') = 'true'
