WITH mistyped AS (
    SELECT line_id
    FROM record_fields AS found JOIN warehouse_types AS expected USING (field_name)
    WHERE found.field_type <> expected.field_type
)
SELECT load_id, entity, page_id, version_time, workbook_id,
       studentuniversalid, companiesid, peopleid, base_salary
FROM flat_rows ANTI JOIN mistyped USING (line_id)
QUALIFY page_id IS NULL OR version_time IS NULL
     OR version_time = max(version_time) OVER (PARTITION BY entity, page_id)
