WITH latest AS (
    SELECT * FROM flat_rows
    WHERE line_id IS NULL AND page_id IS NOT NULL
    QUALIFY version_time = max(version_time) OVER (PARTITION BY entity, page_id)
), companies AS (
    SELECT page_id AS companiesid, max(companiesname) AS current_name
    FROM latest WHERE entity = 'Companies' GROUP BY page_id
)
SELECT entity, page_id, companiesid, companiesname AS stored_name, current_name, count(*) AS stale_rows
FROM latest JOIN companies USING (companiesid)
WHERE entity IN ('Roles', 'Offers') AND companiesname IS DISTINCT FROM current_name
GROUP BY ALL
