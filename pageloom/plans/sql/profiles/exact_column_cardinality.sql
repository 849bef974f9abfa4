SELECT table_name, column_name, count(*) AS filled_pages, count(DISTINCT text) AS distinct_values
FROM page_cells
WHERE kind IN ('title', 'rich_text', 'select', 'url', 'date') AND text IS NOT NULL
GROUP BY ALL
