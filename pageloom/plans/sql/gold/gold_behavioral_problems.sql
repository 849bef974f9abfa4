SELECT problem.page_id AS BehavioralProblemsID, problem.created AS BehavioralProblems_created_time,
       problem.edited AS BehavioralProblems_last_edited_time, problem.workbook_id,
       problem.name AS BehavioralProblemsName, Pattern,
       found.page_id AS BehavioralPatternsID, found.name AS BehavioralPatternsName,
       found.texts['rich_text Description'] AS BehavioralPatternsDescription
FROM (SELECT *, unnest(coalesce(lists['relation Pattern'], [NULL])) AS Pattern
      FROM flat_pages WHERE table_name = 'Behavioral Problems') AS problem
LEFT JOIN flat_pages AS found ON found.table_name = 'Behavioral Patterns' AND found.page_id = Pattern
