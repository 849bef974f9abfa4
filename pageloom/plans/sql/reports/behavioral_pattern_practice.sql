WITH problems AS (
    SELECT target_id AS pattern_id, page_id AS problem_id FROM page_links
    WHERE table_name = 'Behavioral Problems' AND column_name = 'Pattern'
), practice AS (
    SELECT DISTINCT pattern_id, QuestionRetrospectivesID, Self_Rating
    FROM problems JOIN gold_question_retrospectives ON Behavioral_Problem_Equivalent = problem_id
)
SELECT page_id AS pattern_id, workbook_id, name AS pattern_name,
       (SELECT count(DISTINCT problem_id) FROM problems WHERE pattern_id = page_id) AS problems,
       (SELECT count(*) FROM practice WHERE pattern_id = page_id) AS retrospectives,
       (SELECT avg(Self_Rating) FROM practice WHERE pattern_id = page_id) AS mean_rating
FROM flat_pages
WHERE table_name = 'Behavioral Patterns'
