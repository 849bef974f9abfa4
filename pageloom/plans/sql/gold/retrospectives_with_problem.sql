SELECT own.page_id AS QuestionRetrospectivesID, own.created AS QuestionRetrospectives_created_time,
       own.edited AS QuestionRetrospectives_last_edited_time, own.workbook_id,
       own.name AS QuestionRetrospectivesName, link AS Behavioral_Problem_Equivalent,
       found.page_id AS BehavioralProblemsID, found.name AS BehavioralProblemEquivalent
FROM (SELECT *, unnest(coalesce(lists['relation Behavioral_Problem_Equivalent'], [NULL])) AS link
      FROM flat_pages WHERE table_name = 'Question Retrospectives') AS own
LEFT JOIN flat_pages AS found ON found.table_name = 'Behavioral Problems' AND found.page_id = link
