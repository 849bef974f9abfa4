WITH stacked AS (
    SELECT * FROM gold_plain_entities
    UNION ALL BY NAME SELECT 'Domains' AS entity, * FROM gold_domains
    UNION ALL BY NAME SELECT 'People' AS entity, * FROM gold_people
    UNION ALL BY NAME SELECT 'QuestionRetrospectives' AS entity, * FROM gold_question_retrospectives
    UNION ALL BY NAME SELECT 'BehavioralProblems' AS entity, * FROM gold_behavioral_problems
    UNION ALL BY NAME SELECT 'Roles' AS entity, * FROM gold_roles
    UNION ALL BY NAME SELECT 'Requirements' AS entity, * FROM gold_requirements
    UNION ALL BY NAME SELECT 'Offers' AS entity, * FROM gold_offers
    UNION ALL BY NAME SELECT 'Interviews' AS entity, * FROM gold_interviews
)
SELECT stacked.*, StudentUniversalID, StudentName
FROM stacked LEFT JOIN student_bridge USING (workbook_id)
