SELECT source_id AS page_id, first(block_id ORDER BY page_no, pos) AS table_id
FROM (SELECT DISTINCT source_id FROM block_responses)
LEFT JOIN children ON parent_id = source_id AND block_type = 'child_database' AND title = 'Offers'
GROUP BY ALL
