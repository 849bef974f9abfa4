SELECT * REPLACE (array_to_string(Workbooks, '|') AS Workbooks) FROM flat_students
