SELECT * EXCLUDE (companiesname)
FROM flat_rows
WHERE line_id IS NULL
   OR load_id IN (SELECT load_id FROM load_warehouse_batches WHERE outcome = 'loaded')
