SELECT page_id AS ResumesProfilesID, created AS ResumesProfiles_created_time,
       edited AS ResumesProfiles_last_edited_time, workbook_id, name AS ResumesProfilesName,
       texts['url Link'] AS ResumesProfilesLink
FROM flat_pages
WHERE table_name = 'Resumes & Profiles'
