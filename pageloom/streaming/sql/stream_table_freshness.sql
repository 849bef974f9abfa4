WITH listings AS (
    SELECT source_id, fetch_id, listing_state = 'complete' AS complete
    FROM listing_health WHERE origin = 'query'
), edits AS (
    SELECT table_id AS source_id, fetch_id, max(last_edited_time) AS latest_edit
    FROM landed_pages GROUP BY ALL
)
SELECT source_id,
       count(*) AS listings,
       count(*) FILTER (WHERE complete) AS complete_listings,
       max(fetch_id) FILTER (WHERE complete) AS last_complete_fetch_id,
       max(latest_edit) FILTER (WHERE complete) AS fresh_until,
       NOT last(complete ORDER BY fetch_id) AS lagging
FROM listings LEFT JOIN edits USING (source_id, fetch_id)
GROUP BY ALL
