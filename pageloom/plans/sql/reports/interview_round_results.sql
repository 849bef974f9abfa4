WITH memberships AS (
    SELECT DISTINCT Cohort, held.name AS round_name, interview.page_id,
           interview.texts['select Outcome'] AS outcome,
           interview.numbers['number Prep_Hours'] AS hours
    FROM flat_students
    JOIN student_bridge USING (student_id)
    JOIN flat_pages AS interview USING (workbook_id)
    JOIN page_links USING (table_name, page_id)
    JOIN flat_pages AS held ON held.table_name = 'Interview Rounds' AND held.page_id = target_id
    WHERE interview.table_name = 'Interviews' AND column_name = 'Round'
)
SELECT Cohort, round_name, count(*) AS interviews,
       count(*) FILTER (WHERE outcome = 'Passed') AS passed,
       count(*) FILTER (WHERE outcome = 'Failed') AS failed,
       passed / nullif(passed + failed, 0) AS pass_rate,
       avg(hours) AS mean_prep_hours
FROM memberships
WHERE Cohort IS NOT NULL AND round_name IS NOT NULL
GROUP BY Cohort, round_name
