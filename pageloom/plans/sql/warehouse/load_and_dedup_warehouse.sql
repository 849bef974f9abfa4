-- A page keeps the rows of its greatest version that were there first.
SELECT * EXCLUDE (line_id)
FROM appended_rows
QUALIFY page_id IS NULL OR version_time IS NULL OR count(line_id) OVER () = 0
     OR rank() OVER (
            PARTITION BY entity, page_id
            ORDER BY version_time DESC, if(line_id IS NULL, NULL, load_id) NULLS FIRST) = 1
