SELECT student_id, Universal_ID AS StudentUniversalID, Name AS StudentName,
       unnest(coalesce(Workbooks, [NULL])) AS workbook_id
FROM flat_students
