-- Warehouse rows and export records alike, with their own id and version. Only records have a line.
WITH documents AS (
    SELECT NULL::BIGINT AS line_id, load_id, to_json(warehouse_rows) AS doc FROM warehouse_rows
    UNION ALL
    SELECT line_id, load_id, doc
    FROM export_records
    LEFT JOIN (SELECT line_id, json_group_object(field_name, value) AS doc
               FROM record_fields GROUP BY ALL) USING (line_id)
    WHERE record IS NOT NULL
)
SELECT line_id, load_id,
       doc ->> 'entity' AS entity,
       doc ->> (lower(token) || 'id') AS page_id,
       doc ->> (lower(token) || '_last_edited_time') AS version_time,
       doc ->> 'workbook_id' AS workbook_id,
       doc ->> 'studentuniversalid' AS studentuniversalid,
       doc ->> 'companiesid' AS companiesid,
       doc ->> 'companiesname' AS companiesname,
       doc ->> 'peopleid' AS peopleid,
       try_cast(doc ->> 'base_salary' AS DOUBLE) AS base_salary,
       if(json_type(doc, 'due_date') = 'VARCHAR', doc ->> 'due_date', NULL) AS due_date,
       if(json_type(doc, 'referral') = 'BOOLEAN', doc ->> 'referral', NULL)::BOOLEAN AS referral,
       try_cast((doc -> 'equity')::VARCHAR AS DOUBLE) AS equity
FROM documents LEFT JOIN gold_tokens ON token = (doc ->> 'entity')
