WITH cells AS (
    SELECT student_id,
           replace(replace(entry.key, ' ', '_'), '''', '') AS column_name,
           arg_max(entry.value, entry.id) AS property
    FROM students, json_each(if(try(json_type(properties)) = 'OBJECT', properties, '{}')) AS entry
    WHERE (entry.value ->> 'type') IN ('title', 'rich_text', 'relation', 'select', 'date',
                                       'people', 'files', 'url', 'number', 'checkbox')
    GROUP BY ALL
), by_student AS (
    SELECT student_id, json_group_object(column_name, property) AS page FROM cells GROUP BY ALL
)
SELECT student_id, created_time, last_edited_time,
       list_filter(json_extract(page, '$.Name.title[*]'), lambda part: (part ->> 'type') = 'text')[1]
           ->> 'plain_text' AS Name,
       list_filter(json_extract(page, '$.Universal_ID.rich_text[*]'),
                   lambda part: (part ->> 'type') = 'text')[1] ->> 'plain_text' AS Universal_ID,
       page ->> '$.Cohort.select.name' AS Cohort,
       nullif(page ->> '$.Workbooks.relation[*].id', []) AS Workbooks
FROM (SELECT DISTINCT student_id, created_time, last_edited_time FROM students)
LEFT JOIN by_student USING (student_id)
