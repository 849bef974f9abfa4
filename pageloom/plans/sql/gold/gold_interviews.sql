WITH expanded AS (
    SELECT page_id AS InterviewsID, created AS Interviews_created_time,
           edited AS Interviews_last_edited_time, workbook_id, name AS InterviewsName,
           texts['select Outcome'] AS Outcome, numbers['number Prep_Hours'] AS Prep_Hours,
           Interviewers, Question_Retrospectives, Round
    FROM flat_pages,
         unnest(coalesce(lists['relation Interviewers'], [NULL])) AS a(Interviewers),
         unnest(coalesce(lists['relation Question_Retrospectives'], [NULL]))
             AS b(Question_Retrospectives),
         unnest(coalesce(lists['relation Round'], [NULL])) AS c(Round)
    WHERE table_name = 'Interviews'
)
SELECT expanded.*,
       PeopleID, PeopleName, Affiliated_Companies, CompaniesID, AffiliatedCompanyName,
       QuestionRetrospectivesID, QuestionRetrospectivesName, Self_Rating,
       Behavioral_Problem_Equivalent, LeetCode_Equivalent,
       page_id AS InterviewRoundsID, name AS InterviewRoundsName,
       texts['rich_text Description'] AS InterviewRoundsDescription
FROM expanded
LEFT JOIN gold_people ON PeopleID = Interviewers
LEFT JOIN gold_question_retrospectives ON QuestionRetrospectivesID = Question_Retrospectives
LEFT JOIN flat_pages ON table_name = 'Interview Rounds' AND page_id = Round
