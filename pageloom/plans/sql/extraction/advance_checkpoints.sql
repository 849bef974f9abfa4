WITH listings AS (
    SELECT source_id AS table_id, fetch_id, listing_state = 'complete' AS complete
    FROM listing_health WHERE origin = 'query'
), reached AS (
    SELECT table_id, max(last_edited_time) AS latest_edit
    FROM tagged_pages JOIN listings USING (table_id, fetch_id)
    WHERE complete GROUP BY ALL
), latest AS (
    SELECT table_id, last(complete ORDER BY fetch_id) AS complete FROM listings GROUP BY ALL
)
SELECT table_id,
       edited_after AS previous_checkpoint,
       greatest(edited_after, latest_edit) AS next_checkpoint,
       complete IS false AS held_back
FROM (SELECT table_id FROM sync_checkpoints UNION SELECT table_id FROM tables_to_extract)
LEFT JOIN sync_checkpoints USING (table_id)
LEFT JOIN reached USING (table_id)
LEFT JOIN latest USING (table_id)
