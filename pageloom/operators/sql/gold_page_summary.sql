SELECT entity,
       doc ->> (entity || 'ID') AS page_id,
       workbook_id,
       doc ->> (entity || '_last_edited_time') AS version_time,
       count(*) AS gold_rows,
       min(CompaniesName) AS least_company,
       min(StudentUniversalID) AS least_student
FROM (SELECT *, to_json(struct_pack(*COLUMNS('ID$|_last_edited_time$'))) AS doc
      FROM build_gold_table)
GROUP BY ALL
