WITH pages AS (SELECT *, regexp_replace(table_name, '[ &]', '', 'g') AS entity FROM flat_pages)
SELECT entity, workbook_id, page_id AS ExercisesID, created AS Exercises_created_time,
       edited AS Exercises_last_edited_time, name AS ExercisesName,
       texts['select Progress'] AS Progress
FROM pages WHERE table_name = 'Exercises'
UNION ALL BY NAME
SELECT entity, workbook_id, page_id AS ActionItemsID, created AS ActionItems_created_time,
       edited AS ActionItems_last_edited_time, name AS ActionItemsName,
       texts['people Assigned_By'] AS Assigned_By, texts['date Due_Date'] AS Due_Date,
       flags['checkbox Done'] AS Done
FROM pages WHERE table_name = 'Action Items'
UNION ALL BY NAME
SELECT entity, workbook_id, page_id AS LocationsID, created AS Locations_created_time,
       edited AS Locations_last_edited_time, texts['title City'] AS City,
       texts['select Country'] AS Country, texts['select Region'] AS Region
FROM pages WHERE table_name = 'Locations'
UNION ALL BY NAME
SELECT entity, workbook_id, page_id AS LevelsID, created AS Levels_created_time,
       edited AS Levels_last_edited_time, name AS LevelsName
FROM pages WHERE table_name = 'Levels'
UNION ALL BY NAME
SELECT 'ResumesProfiles' AS entity, * FROM gold_resumes
UNION ALL BY NAME
SELECT entity, workbook_id, page_id AS RemoteStatusID, created AS RemoteStatus_created_time,
       edited AS RemoteStatus_last_edited_time, name AS RemoteStatusName,
       texts['rich_text Description'] AS RemoteStatusDescription
FROM pages WHERE table_name = 'Remote Status'
UNION ALL BY NAME
SELECT 'Companies' AS entity, * FROM gold_companies
UNION ALL BY NAME
SELECT entity, workbook_id, page_id AS BusinessUnitsID, created AS BusinessUnits_created_time,
       edited AS BusinessUnits_last_edited_time, name AS BusinessUnitsName
FROM pages WHERE table_name = 'Business Units'
UNION ALL BY NAME
SELECT entity, workbook_id, page_id AS FunctionalUnitsID, created AS FunctionalUnits_created_time,
       edited AS FunctionalUnits_last_edited_time, name AS FunctionalUnitsName
FROM pages WHERE table_name = 'Functional Units'
UNION ALL BY NAME
SELECT entity, workbook_id, page_id AS InterviewRoundsID, created AS InterviewRounds_created_time,
       edited AS InterviewRounds_last_edited_time, name AS InterviewRoundsName,
       texts['rich_text Description'] AS InterviewRoundsDescription
FROM pages WHERE table_name = 'Interview Rounds'
UNION ALL BY NAME
SELECT entity, workbook_id, page_id AS BehavioralPatternsID,
       created AS BehavioralPatterns_created_time, edited AS BehavioralPatterns_last_edited_time,
       name AS BehavioralPatternsName, texts['rich_text Description'] AS BehavioralPatternsDescription
FROM pages WHERE table_name = 'Behavioral Patterns'
