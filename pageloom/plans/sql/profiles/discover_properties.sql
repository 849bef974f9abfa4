SELECT table_name, column_name, kind, supported,
       count(DISTINCT page_id) AS pages, count(DISTINCT workbook_id) AS workbooks
FROM page_properties
GROUP BY ALL
