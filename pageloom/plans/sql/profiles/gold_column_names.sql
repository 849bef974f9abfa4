WITH all_columns AS (
    SELECT table_name, unnest([column_name, 'id', 'created_time', 'last_edited_time', 'workbook_id'])
               AS column_name
    FROM entity_columns
    UNION
    SELECT table_name, column_name FROM page_cells SEMI JOIN entity_columns USING (table_name)
), named AS (
    SELECT table_name, column_name,
           regexp_replace(table_name, '[ &]', '', 'g') AS entity,
           regexp_replace(
               CASE WHEN dropped THEN NULL
                    WHEN column_name = 'id' THEN entity || 'ID'
                    WHEN column_name IN ('created_time', 'last_edited_time')
                        THEN entity || '_' || column_name
                    WHEN column_name = 'Name' AND table_name = 'Domains' THEN 'DomainName'
                    WHEN column_name IN ('Name', 'Description', 'Link', 'Why_its_interesting')
                        THEN entity || column_name
                    ELSE column_name END,
               '[#@&,]', '', 'g') AS gold_name
    FROM all_columns LEFT JOIN entity_columns USING (table_name, column_name)
)
SELECT *,
       count(gold_name) OVER (
           PARTITION BY table_name,
               translate(gold_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
       ) > 1 AS clashes
FROM named
