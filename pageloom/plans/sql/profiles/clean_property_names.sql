SELECT table_name, property_name, column_name, count(*) AS pages FROM page_cells GROUP BY ALL
