-- One row per page. Its values are in maps whose keys are 'kind column_name'.
WITH page_values AS (
    SELECT table_name, page_id, workbook_id, last_edited_time,
           count(*) AS column_count,
           map_from_entries(list((kind || ' ' || column_name, shown))) AS texts,
           map_from_entries(list((kind || ' ' || column_name, number))) AS numbers,
           map_from_entries(list((kind || ' ' || column_name, flag))) AS flags,
           map_from_entries(list((kind || ' ' || column_name, items))) AS lists
    FROM page_cells
    GROUP BY ALL
), labels AS (
    SELECT table_name, page_id, workbook_id, last_edited_time,
           list_filter(json_extract(property, '$.title[*]'), lambda part: (part ->> 'type') = 'text')[1]
               ->> 'plain_text' AS label
    FROM page_properties
    WHERE kind = 'title'
)
SELECT * EXCLUDE (properties),
       texts['title Name'] AS name,
       strftime(created_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS created,
       strftime(last_edited_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS edited
FROM current_pages
LEFT JOIN page_values USING (table_name, page_id, workbook_id, last_edited_time)
LEFT JOIN labels USING (table_name, page_id, workbook_id, last_edited_time)
