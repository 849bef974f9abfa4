SELECT entity, page_id, version_time, first_load_id,
       count(DISTINCT load_id) AS loads,
       count(*) FILTER (WHERE load_id = first_load_id) AS kept_rows,
       count(*) FILTER (WHERE load_id > first_load_id) AS removed_rows
FROM (SELECT *, min(load_id) OVER (PARTITION BY entity, page_id, version_time) AS first_load_id
      FROM flat_rows
      WHERE line_id IS NULL AND page_id IS NOT NULL AND version_time IS NOT NULL)
GROUP BY ALL
HAVING removed_rows > 0
