SELECT column_name, target_id, count(*) AS links,
       sum(count(*)) OVER (PARTITION BY column_name)::BIGINT AS total_links
FROM page_links JOIN entity_columns USING (table_name, column_name)
WHERE table_name = 'Roles' AND kind = 'relation'
GROUP BY column_name, target_id
