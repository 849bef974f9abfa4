SELECT origin, source_id, fetch_id, page_no, is_first_fetch, is_latest_fetch,
       generate_subscripts(envelope -> '$.results[*]', 1)::INTEGER - 1 AS pos,
       unnest(envelope -> '$.results[*]') AS item
FROM judged_responses
WHERE accepted
