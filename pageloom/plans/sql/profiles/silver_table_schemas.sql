SELECT table_name, column_name,
       string_agg(DISTINCT kind, '|' ORDER BY kind) AS kinds,
       if(count(DISTINCT own_type) > 1, 'string', min(own_type)) AS silver_type,
       count(DISTINCT own_type) > 1 AS type_conflict,
       count(shown) + count(number) + count(flag) AS filled_pages
FROM (SELECT *, CASE WHEN kind = 'number' THEN 'double'
                     WHEN kind = 'checkbox' THEN 'boolean'
                     WHEN kind IN ('relation', 'people') THEN 'array<string>'
                     ELSE 'string' END AS own_type
      FROM page_cells)
GROUP BY ALL
