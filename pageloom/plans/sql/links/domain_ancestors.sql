WITH RECURSIVE steps AS (
    SELECT page_id, target_id FROM known_links
    WHERE table_name = 'Domains' AND column_name = 'Parents' AND target_table = 'Domains'
), climbs(domain_id, ancestor_id, trail) AS (
    SELECT page_id, target_id, [target_id] FROM steps
    UNION ALL
    SELECT domain_id, target_id, list_append(trail, target_id)
    FROM climbs JOIN steps ON page_id = ancestor_id
    WHERE NOT list_contains(trail, target_id)
)
SELECT domain_id, ancestor_id, min(len(trail))::INTEGER AS hops, name AS ancestor_name,
       ancestor_id NOT IN (SELECT page_id FROM steps) AS ancestor_is_root
FROM climbs JOIN flat_pages ON table_name = 'Domains' AND page_id = ancestor_id
GROUP BY domain_id, ancestor_id, name
