SELECT line_id, load_id,
       translate(entry.key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS field_name,
       entry.value,
       CASE entry.type WHEN 'NULL' THEN NULL
                       WHEN 'VARCHAR' THEN 'text'
                       WHEN 'BOOLEAN' THEN 'flag'
                       WHEN 'ARRAY' THEN 'list'
                       WHEN 'OBJECT' THEN 'object'
                       ELSE 'number' END AS field_type
FROM export_records, json_each(record) AS entry
QUALIFY entry.id = max(entry.id) OVER (PARTITION BY line_id, field_name)
