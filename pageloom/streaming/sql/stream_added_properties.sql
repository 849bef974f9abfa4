-- Reads: first_run_pages as current_pages
WITH added AS (
    SELECT entity, page_id, kind, shown, number, flag,
           translate(gold_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM page_cells
    JOIN gold_column_names USING (table_name, column_name)
    ANTI JOIN entity_columns USING (table_name, column_name)
    QUALIFY place = max(place) OVER (PARTITION BY entity, page_id, name)
), taken AS (
    SELECT lower(unnest(json_keys(doc) || ['', 'load_id'])) AS name
    FROM (SELECT min(doc) AS doc FROM gold_main_columns)
), stored AS (
    SELECT entity, page_id, workbook_id, version_time, count(*) AS stored_rows
    FROM gold_main_columns GROUP BY ALL
)
SELECT entity, page_id, name AS column_name, workbook_id, version_time, stored_rows,
       CASE WHEN kind = 'number' THEN 'number'
            WHEN kind = 'checkbox' THEN 'flag'
            WHEN kind IN ('relation', 'people') THEN 'list'
            ELSE 'text' END AS value_type,
       shown AS text_value, number AS number_value, flag AS flag_value
FROM added JOIN stored USING (entity, page_id) ANTI JOIN taken USING (name)
WHERE shown IS NOT NULL OR number IS NOT NULL OR flag IS NOT NULL
