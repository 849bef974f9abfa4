WITH items AS (
    SELECT source_id, fetch_id, page_no, accepted,
           generate_subscripts(envelope -> '$.results[*]', 1)::INTEGER - 1 AS pos,
           unnest(envelope -> '$.results[*]') AS item
    FROM judged_responses
    WHERE origin = 'query' AND good
), winners AS (
    SELECT DISTINCT table_id AS source_id, fetch_id, page_no, pos, true AS won
    FROM synced_pages
    WHERE landed
), outcomes AS (
    SELECT source_id, fetch_id,
           try_cast(item ->> 'last_edited_time' AS TIMESTAMPTZ) AS edited,
           CASE WHEN NOT accepted THEN 'after_break'
                WHEN (item ->> 'id') IS NULL OR edited IS NULL
                     OR try_cast(item ->> 'created_time' AS TIMESTAMPTZ) IS NULL THEN 'incomplete'
                WHEN NOT EXISTS (SELECT 1 FROM discover_table_catalog AS listed
                                 WHERE listed.table_id = source_id) THEN 'uncataloged'
                WHEN NOT EXISTS (SELECT 1 FROM tables_to_extract AS listed
                                 WHERE listed.table_id = source_id) THEN 'excluded'
                WHEN edited <= edited_after THEN 'behind_checkpoint'
                WHEN won THEN 'applied'
                ELSE 'superseded' END AS outcome
    FROM items
    LEFT JOIN winners USING (source_id, fetch_id, page_no, pos)
    LEFT JOIN sync_checkpoints ON table_id = source_id
)
SELECT source_id, fetch_id,
       count(outcome) AS results,
       count(*) FILTER (WHERE outcome = 'after_break') AS after_break,
       count(*) FILTER (WHERE outcome = 'incomplete') AS incomplete,
       count(*) FILTER (WHERE outcome = 'uncataloged') AS uncataloged,
       count(*) FILTER (WHERE outcome = 'excluded') AS excluded,
       count(*) FILTER (WHERE outcome = 'behind_checkpoint') AS behind_checkpoint,
       count(*) FILTER (WHERE outcome = 'applied') AS applied,
       count(*) FILTER (WHERE outcome = 'superseded') AS superseded
FROM (SELECT DISTINCT source_id, fetch_id FROM query_responses)
LEFT JOIN outcomes USING (source_id, fetch_id)
GROUP BY ALL
