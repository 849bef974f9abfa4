-- The table's columns are carried from batch to batch as a list of names and types.
WITH RECURSIVE batches AS (
    SELECT *, row_number() OVER (ORDER BY load_id) AS step
    FROM (SELECT load_id, count(record) AS records, count(*) FILTER (WHERE is_bad) AS bad_lines
          FROM export_records GROUP BY ALL)
    LEFT JOIN (SELECT load_id, list(DISTINCT {'name': field_name, 'type': field_type}) AS fields
               FROM record_fields WHERE field_type IS NOT NULL GROUP BY ALL) USING (load_id)
), loads(step, outcome, added, known) AS (
    SELECT 0::BIGINT, '', []::VARCHAR[], list({'name': field_name, 'type': field_type})
    FROM warehouse_types
    UNION ALL
    SELECT step, outcome,
           if(outcome = 'loaded', [it.name FOR it IN fields IF NOT list_contains(known, it)], []),
           if(outcome = 'loaded', grown, known)
    FROM (SELECT batches.step, fields, known,
                 list_distinct(list_concat(known, fields)) AS grown,
                 CASE WHEN records = 0 THEN 'empty'
                      WHEN list_unique([it.name FOR it IN grown]) < len(grown) THEN 'rejected'
                      ELSE 'loaded' END AS outcome
          FROM loads JOIN batches ON batches.step = loads.step + 1)
)
SELECT load_id, outcome, records, bad_lines,
       coalesce(array_to_string(list_sort(added), '|'), '') AS new_columns,
       (SELECT count(*) FROM warehouse_rows)
           + sum(if(outcome = 'loaded', records, 0)) OVER (ORDER BY step)::BIGINT AS table_rows,
       len(known)::INTEGER AS table_columns
FROM batches JOIN loads USING (step)
