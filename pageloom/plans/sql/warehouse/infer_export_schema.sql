SELECT load_id, field_name,
       if(count(DISTINCT field_type) > 1, 'mixed', coalesce(min(field_type), 'none')) AS field_type,
       count(*) AS present,
       count(field_type) AS filled
FROM record_fields
GROUP BY ALL
