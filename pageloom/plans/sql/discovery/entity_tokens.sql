SELECT table_name, regexp_replace(table_name, '[ &]', '', 'g') AS token, count(*) AS tables
FROM discover_table_catalog
GROUP BY ALL
