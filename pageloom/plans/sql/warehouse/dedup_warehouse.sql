SELECT load_id, entity, page_id, version_time, workbook_id,
       studentuniversalid, companiesid, peopleid, base_salary
FROM flat_rows AS own
WHERE line_id IS NULL AND NOT EXISTS (
    SELECT 1 FROM flat_rows AS other
    WHERE other.line_id IS NULL AND other.entity = own.entity AND other.page_id = own.page_id
      AND other.version_time > own.version_time)
