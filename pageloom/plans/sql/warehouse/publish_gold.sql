WITH stored AS (
    SELECT load_id, entity, page_id, version_time, workbook_id,
           studentuniversalid, companiesid, peopleid, base_salary
    FROM flat_rows WHERE line_id IS NULL
), exported AS (
    SELECT (SELECT coalesce(max(load_id), 0) + 1 FROM stored), entity,
           doc ->> (entity || 'ID') AS page_id,
           doc ->> (entity || '_last_edited_time') AS version_time,
           workbook_id, StudentUniversalID, CompaniesID, PeopleID, Base_Salary
    FROM (SELECT *, to_json(struct_pack(*COLUMNS('ID$|_last_edited_time$'))) AS doc
          FROM build_gold_table)
)
SELECT *
FROM (SELECT * FROM stored ANTI JOIN exported USING (entity, page_id)
      UNION ALL
      SELECT * FROM exported)
QUALIFY page_id IS NULL OR version_time IS NULL OR NOT EXISTS (SELECT 1 FROM exported)
     OR version_time = max(version_time) OVER (PARTITION BY entity, page_id)
