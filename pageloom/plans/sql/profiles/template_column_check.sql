SELECT pages.workbook_id, table_name, column_name,
       count(*) AS pages,
       count(*) FILTER (WHERE found.kind IS NULL) AS missing_pages,
       count(*) FILTER (WHERE found.kind <> declared.kind) AS retyped_pages,
       min(found.kind) FILTER (WHERE found.kind <> declared.kind) AS found_kind
FROM current_pages AS pages
JOIN entity_columns AS declared USING (table_name)
LEFT JOIN page_cells AS found USING (table_name, page_id, column_name)
WHERE try(json_type(properties)) = 'OBJECT'
GROUP BY ALL
HAVING missing_pages > 0 OR retyped_pages > 0
