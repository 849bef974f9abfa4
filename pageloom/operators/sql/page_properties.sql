-- Every property of every readable page, with its place on the page.
SELECT table_name, page_id, workbook_id, last_edited_time,
       entry.id AS place,
       entry.key AS property_name,
       replace(replace(entry.key, ' ', '_'), '''', '') AS column_name,
       entry.value ->> 'type' AS kind,
       entry.value AS property,
       kind IN ('title', 'rich_text', 'relation', 'select', 'date',
                'people', 'files', 'url', 'number', 'checkbox') AS supported
FROM current_pages, json_each(if(try(json_type(properties)) = 'OBJECT', properties, '{}')) AS entry
