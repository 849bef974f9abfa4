-- Every line, with its record if it is readable.
SELECT line_id, load_id,
       if(try(json_type(line_text)) = 'OBJECT', line_text, NULL) AS record,
       record IS NULL AND NOT regexp_full_match(coalesce(line_text, ''), '[\s\v\x{85}\pZ]*') AS is_bad
FROM export_lines
