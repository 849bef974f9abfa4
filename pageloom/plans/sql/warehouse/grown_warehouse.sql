SELECT * EXCLUDE (line_id) FROM appended_rows
