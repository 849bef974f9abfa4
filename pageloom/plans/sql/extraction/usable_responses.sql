SELECT source_id, fetch_id, page_no, landed_at
FROM judged_responses
WHERE origin = 'query' AND accepted
