WITH letters AS (
    SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals, 'abcdefghijklmnopqrstuvwxyz' AS small,
           '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$' AS outer_space
), wanted AS (
    SELECT page.table_name AS source_table, page_id, column_name, declared.table_name, workbook_id,
           kind
    FROM current_pages AS page, letters, entity_columns AS declared
    WHERE NOT dropped
      AND translate(regexp_replace(page.table_name, outer_space, '', 'g'), capitals, small)
          = lower(declared.table_name)
), offered AS (
    SELECT table_name AS source_table, page_id, kind, place, property_name, column_name AS exact,
           translate(regexp_replace(property_name, outer_space, '', 'g'),
                     capitals || ' ''', small || '_') AS loose,
           json_extract(property, '$.' || kind) AS payload
    FROM page_properties, letters
    WHERE supported
), chosen AS (
    SELECT source_table, page_id, column_name, property_name, payload,
           CASE WHEN exact = column_name THEN 'exact'
                WHEN loose = lower(column_name) THEN 'spelling'
                WHEN kind = 'title' THEN 'title' END AS matched_by
    FROM wanted JOIN offered USING (source_table, page_id, kind)
    WHERE matched_by IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source_table, page_id, column_name ORDER BY matched_by, place DESC) = 1
)
SELECT source_table, page_id, column_name, table_name, workbook_id,
       coalesce(matched_by, 'none') AS matched_by,
       property_name AS found_name,
       CASE WHEN kind IN ('title', 'rich_text') THEN
                list_filter(json_extract(payload, '$[*]'),
                            lambda part: (part ->> 'type') = 'text')[1] ->> 'plain_text'
            WHEN kind = 'select' THEN payload ->> 'name'
            WHEN kind = 'date' THEN payload ->> 'start'
            WHEN kind IN ('url', 'files') THEN payload ->> '$'
            WHEN kind IN ('relation', 'people') AND json_array_length(payload) > 0 THEN
                array_to_string(list_transform(
                    json_extract(payload, '$[*]'),
                    lambda item: coalesce(if(kind = 'people', item ->> 'name', item ->> 'id'), '')
                ), '|') END AS text_value,
       CASE kind WHEN 'number' THEN (payload ->> '$')::DOUBLE END AS number_value,
       CASE kind WHEN 'checkbox' THEN (payload ->> '$')::BOOLEAN END AS flag_value
FROM wanted LEFT JOIN chosen USING (source_table, page_id, column_name)
