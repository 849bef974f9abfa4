SELECT origin, source_id, fetch_id,
       count(*) AS responses,
       count(*) FILTER (WHERE accepted) AS accepted_responses,
       sum(if(accepted, json_array_length(envelope, '$.results'), 0))::BIGINT AS accepted_results,
       CASE WHEN bool_or(accepted AND (envelope ->> 'has_more') = 'false') THEN 'complete'
            WHEN bool_or(accepted) THEN 'truncated'
            ELSE 'failed' END AS listing_state,
       if(listing_state = 'truncated',
          last(envelope ->> 'next_cursor' ORDER BY page_no) FILTER (WHERE accepted),
          NULL) AS resume_cursor
FROM judged_responses
GROUP BY origin, source_id, fetch_id
