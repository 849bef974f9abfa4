SELECT workbook_id,
       count(pos) AS table_count,
       string_agg(coalesce(table_name, ''), '|' ORDER BY page_no, pos) AS table_names,
       string_agg(coalesce(table_id, ''), '|' ORDER BY page_no, pos) AS table_ids
FROM walks
WHERE era = 'latest' AND source_page_id IS NOT NULL
GROUP BY ALL
