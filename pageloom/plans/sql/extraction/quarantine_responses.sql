SELECT origin, source_id, fetch_id, page_no, -1 AS pos,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN good THEN 'after_break'
            ELSE 'bad_body' END AS reason,
       http_status,
       if(reason = 'http_error', envelope ->> 'code', NULL) AS error_code
FROM judged_responses
WHERE NOT accepted
UNION ALL
SELECT 'query', *, 'incomplete_page', 200, NULL
FROM (SELECT source_id, fetch_id, page_no, pos FROM accepted_items WHERE origin = 'query'
      EXCEPT
      SELECT table_id, fetch_id, page_no, pos FROM landed_pages)
