SELECT offer.*, gold_roles.* EXCLUDE (Roles_created_time, Roles_last_edited_time, workbook_id)
FROM (SELECT page_id AS OffersID, created AS Offers_created_time, edited AS Offers_last_edited_time,
             workbook_id, name AS OffersName, numbers['number Base_Salary'] AS Base_Salary,
             flags['checkbox Accepted'] AS Accepted,
             unnest(coalesce(lists['relation Role'], [NULL])) AS Role
      FROM flat_pages WHERE table_name = 'Offers') AS offer
LEFT JOIN gold_roles ON RolesID = Role
