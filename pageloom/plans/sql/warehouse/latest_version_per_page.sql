SELECT entity, page_id, latest_version,
       count(DISTINCT version_time) AS versions,
       count(*) AS total_rows,
       count(*) FILTER (WHERE version_time < latest_version) AS superseded_rows
FROM (SELECT *, max(version_time) OVER (PARTITION BY entity, page_id) AS latest_version
      FROM flat_rows WHERE line_id IS NULL AND page_id IS NOT NULL)
GROUP BY ALL
