-- The landed pages, with whether a run before the last fetch sees them, and whether they are past
-- the checkpoint that such a run would leave.
WITH marked AS (
    SELECT *, fetch_id < (SELECT max(fetch_id) FROM query_responses) AS is_early FROM landed_pages
), complete AS (
    SELECT source_id AS table_id, fetch_id
    FROM listing_health WHERE origin = 'query' AND listing_state = 'complete'
), reached AS (
    SELECT table_id, max(last_edited_time) AS latest_edit
    FROM marked JOIN complete USING (table_id, fetch_id)
    WHERE is_early GROUP BY ALL
)
SELECT *, coalesce(last_edited_time > latest_edit, true) AS is_past_early_run
FROM marked LEFT JOIN reached USING (table_id)
