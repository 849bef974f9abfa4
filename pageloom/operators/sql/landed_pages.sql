SELECT source_id AS table_id, fetch_id, page_no, pos, is_latest_fetch,
       item ->> 'id' AS page_id,
       try_cast(item ->> 'created_time' AS TIMESTAMPTZ) AS created_time,
       try_cast(item ->> 'last_edited_time' AS TIMESTAMPTZ) AS last_edited_time,
       item ->> 'properties' AS properties,
       coalesce(len(json_keys(item, '$.properties')), 0)::INTEGER AS property_count
FROM accepted_items
WHERE origin = 'query'
  AND page_id IS NOT NULL AND created_time IS NOT NULL AND last_edited_time IS NOT NULL
