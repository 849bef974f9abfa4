SELECT link.page_id AS role_id, count(*) AS quotes, avg(numbers['number Market_Base']) AS market_base
FROM known_links AS link
JOIN flat_pages AS pay ON pay.table_name = target_table AND pay.page_id = target_id
WHERE link.table_name = 'Roles' AND column_name = 'Market_Compensation'
  AND target_table = 'Market Compensation' AND numbers['number Market_Base'] > 0
GROUP BY ALL
