-- Reads: merged_pages as current_pages
WITH lookups(table_name, column_name, target_table) AS (VALUES
    ('Domains', 'Parents', 'Domains'), ('People', 'Affiliated_Companies', 'Companies'),
    ('Behavioral Problems', 'Pattern', 'Behavioral Patterns'),
    ('Roles', 'Company', 'Companies'), ('Roles', 'Level', 'Levels'), ('Roles', 'Domain', 'Domains'),
    ('Roles', 'Location', 'Locations'), ('Roles', 'Market_Compensation', 'Market Compensation'),
    ('Roles', 'Resumes_&_Profiles', 'Resumes & Profiles'), ('Roles', 'Contacts', 'People'),
    ('Roles', 'Business_Unit', 'Business Units'), ('Roles', 'Functional_Unit', 'Functional Units'),
    ('Roles', 'Remote_Status', 'Remote Status'), ('Roles', 'Hiring_Manager', 'People'),
    ('Roles', 'Recruiters', 'People'), ('Requirements', 'Companies_Satisfying', 'Companies'),
    ('Requirements', 'Roles_Satisfying', 'Roles'), ('Offers', 'Role', 'Roles'),
    ('Interviews', 'Interviewers', 'People'), ('Interviews', 'Round', 'Interview Rounds'),
    ('Interviews', 'Question_Retrospectives', 'Question Retrospectives')
), uses AS MATERIALIZED (
    SELECT * FROM known_links JOIN lookups USING (table_name, column_name, target_table)
), chains AS (
    SELECT table_name, page_id, workbook_id, 0 AS hops, table_name AS end_table, page_id AS end_id
    FROM current_pages
    UNION ALL
    SELECT table_name, page_id, workbook_id, 1, target_table, target_id FROM uses
    UNION ALL
    SELECT a.table_name, a.page_id, a.workbook_id, 2, b.target_table, b.target_id
    FROM uses AS a JOIN uses AS b ON b.table_name = a.target_table AND b.page_id = a.target_id
    WHERE a.table_name || '>' || b.table_name IN ('Roles>Domains', 'Interviews>People', 'Offers>Roles')
    UNION ALL
    SELECT a.table_name, a.page_id, a.workbook_id, 3, c.target_table, c.target_id
    FROM uses AS a
    JOIN uses AS b ON b.table_name = a.target_table AND b.page_id = a.target_id
    JOIN uses AS c ON c.table_name = b.target_table AND c.page_id = b.target_id
    WHERE a.table_name = 'Offers' AND c.table_name = 'Domains'
)
SELECT regexp_replace(chains.table_name, '[ &]', '', 'g') AS entity,
       chains.page_id, chains.workbook_id, min(hops) AS hops
FROM chains
JOIN current_pages AS reached ON reached.table_name = end_table AND reached.page_id = end_id
WHERE landed AND chains.table_name <> 'Market Compensation'
  AND chains.table_name IN (SELECT table_name FROM entity_columns)
GROUP BY ALL
