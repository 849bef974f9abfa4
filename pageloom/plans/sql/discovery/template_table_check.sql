WITH expected AS (
    SELECT workbook_id, table_name, true AS is_template
    FROM (SELECT DISTINCT workbook_id FROM discover_table_catalog),
         (SELECT DISTINCT table_name FROM entity_columns)
), found AS (
    SELECT workbook_id, table_name, count(*) AS tables FROM tables_to_extract GROUP BY ALL
), findings AS (
    SELECT workbook_id, table_name,
           CASE WHEN is_template IS NULL THEN 'unknown'
                WHEN tables IS NULL THEN 'missing'
                WHEN tables > 1 THEN 'doubled' END AS finding,
           coalesce(tables, 0) AS copies
    FROM expected FULL JOIN found USING (workbook_id, table_name)
)
SELECT *,
       (SELECT min(declared.table_name) FROM entity_columns AS declared
        WHERE finding = 'unknown' AND lower(declared.table_name) = lower(
            regexp_replace(findings.table_name, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'))
       ) AS likely_table
FROM findings
WHERE finding IS NOT NULL
