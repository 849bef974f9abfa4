-- One row per page and column, with the value in the slot of its kind.
WITH winners AS (
    SELECT *, json_extract(property, '$.' || kind) AS payload
    FROM page_properties
    WHERE supported
    QUALIFY place = max(place) OVER (
        PARTITION BY table_name, page_id, workbook_id, last_edited_time, column_name)
)
SELECT *,
       CASE WHEN kind IN ('title', 'rich_text') THEN
                list_filter(json_extract(payload, '$[*]'), lambda part: (part ->> 'type') = 'text')[1]
                    ->> 'plain_text'
            WHEN kind = 'select' THEN payload ->> 'name'
            WHEN kind = 'date' THEN payload ->> 'start'
            WHEN kind IN ('url', 'files') THEN payload ->> '$' END AS text,
       CASE kind WHEN 'number' THEN (payload ->> '$')::DOUBLE END AS number,
       CASE kind WHEN 'checkbox' THEN (payload ->> '$')::BOOLEAN END AS flag,
       CASE WHEN kind IN ('relation', 'people') AND json_array_length(payload) > 0 THEN
            list_transform(json_extract(payload, '$[*]'),
                           lambda item: if(kind = 'people', item ->> 'name', item ->> 'id'))
       END AS items,
       coalesce(text, array_to_string(list_transform(items, lambda item: coalesce(item, '')), '|'))
           AS shown
FROM winners
