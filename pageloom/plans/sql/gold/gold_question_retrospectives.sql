SELECT page_id AS QuestionRetrospectivesID, created AS QuestionRetrospectives_created_time,
       edited AS QuestionRetrospectives_last_edited_time, workbook_id,
       name AS QuestionRetrospectivesName, numbers['number Self_Rating'] AS Self_Rating,
       Behavioral_Problem_Equivalent, LeetCode_Equivalent
FROM flat_pages,
     unnest(coalesce(lists['relation Behavioral_Problem_Equivalent'], [NULL]))
         AS a(Behavioral_Problem_Equivalent),
     unnest(coalesce(lists['relation LeetCode_Equivalent'], [NULL])) AS b(LeetCode_Equivalent)
WHERE table_name = 'Question Retrospectives'
