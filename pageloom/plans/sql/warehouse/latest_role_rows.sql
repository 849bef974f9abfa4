SELECT load_id, rolesid, roles_last_edited_time, title, stage, companiesid
FROM warehouse_rows
WHERE entity = 'Roles'
QUALIFY rolesid IS NULL OR roles_last_edited_time IS NULL
     OR roles_last_edited_time = max(roles_last_edited_time) OVER (PARTITION BY rolesid)
