SELECT student_id, Cohort,
       count(*) FILTER (WHERE table_name = 'Roles') AS roles,
       count(*) FILTER (WHERE table_name = 'Interviews') AS interviews,
       count(*) FILTER (WHERE table_name = 'Interviews' AND texts['select Outcome'] = 'Passed')
           AS passed_interviews,
       count(*) FILTER (WHERE table_name = 'Offers') AS offers,
       count(*) FILTER (WHERE table_name = 'Offers' AND flags['checkbox Accepted']) AS accepted_offers,
       max(numbers['number Base_Salary']) FILTER (WHERE table_name = 'Offers') AS best_salary
FROM flat_students
JOIN (SELECT DISTINCT student_id, workbook_id FROM student_bridge) USING (student_id)
LEFT JOIN flat_pages USING (workbook_id)
GROUP BY ALL
