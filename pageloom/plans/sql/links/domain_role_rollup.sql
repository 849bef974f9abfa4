WITH domains AS (
    SELECT page_id AS domain_id, workbook_id, name AS domain_name
    FROM flat_pages WHERE table_name = 'Domains'
), members AS (
    SELECT ancestor_id AS domain_id, domain_ancestors.domain_id AS member_id FROM domain_ancestors
    UNION
    SELECT domain_id, domain_id FROM domains
)
SELECT domains.*,
       count(DISTINCT member_id) - 1 AS subdomains,
       count(DISTINCT page_id) FILTER (WHERE member_id = domain_id) AS direct_roles,
       count(DISTINCT page_id) AS total_roles
FROM domains
JOIN members USING (domain_id)
LEFT JOIN page_links ON table_name = 'Roles' AND column_name = 'Domain' AND target_id = member_id
GROUP BY ALL
