SELECT table_name, page_id, column_name,
       text AS kept_text,
       array_to_string(payload ->> '$[*].plain_text', '') AS full_text,
       json_array_length(payload)::INTEGER AS fragments,
       (length(full_text) - length(coalesce(text, '')))::INTEGER AS lost_chars
FROM page_cells
WHERE kind IN ('title', 'rich_text') AND full_text <> coalesce(text, '')
