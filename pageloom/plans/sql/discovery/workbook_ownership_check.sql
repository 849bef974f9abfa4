SELECT workbook_id,
       CASE WHEN workbook_id NOT IN (SELECT workbook_id FROM workbooks) THEN 'unknown_workbook'
            WHEN workbook_id NOT IN (SELECT workbook_id FROM workbooks_in_use)
                THEN 'owned_but_unassigned'
            WHEN students = 0 THEN 'unowned'
            WHEN mentions > students THEN 'listed_twice'
            WHEN students > 1 THEN 'shared' END AS finding,
       students
FROM (SELECT workbook_id, count(student_id) AS mentions, count(DISTINCT student_id) AS students
      FROM workbooks_in_use FULL JOIN student_bridge USING (workbook_id)
      GROUP BY ALL)
WHERE workbook_id IS NOT NULL AND finding IS NOT NULL
