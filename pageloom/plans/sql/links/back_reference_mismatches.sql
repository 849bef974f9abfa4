WITH sides(link_name, listed_by, table_name, column_name, target_table, mirror) AS (VALUES
    ('role_company', 'forward', 'Roles', 'Company', 'Companies', 'Roles'),
    ('role_company', 'reverse', 'Companies', 'Roles', 'Roles', 'Company'),
    ('person_company', 'forward', 'People', 'Affiliated_Companies', 'Companies', 'Contacts'),
    ('person_company', 'reverse', 'Companies', 'Contacts', 'People', 'Affiliated_Companies'),
    ('interview_person', 'forward', 'Interviews', 'Interviewers', 'People', 'Interviews_Given'),
    ('interview_person', 'reverse', 'People', 'Interviews_Given', 'Interviews', 'Interviewers')
)
SELECT link_name,
       if(listed_by = 'forward', link.page_id, target_id) AS from_id,
       if(listed_by = 'forward', target_id, link.page_id) AS to_id,
       listed_by,
       (other.property ->> 'has_more') IS NOT DISTINCT FROM 'true' AS other_list_cut
FROM known_links AS link
JOIN sides USING (table_name, column_name, target_table)
LEFT JOIN page_cells AS other
       ON other.table_name = link.target_table AND other.page_id = target_id
      AND other.column_name = mirror AND other.kind = 'relation'
WHERE NOT list_contains(coalesce(other.items, []), link.page_id)
