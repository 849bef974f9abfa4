-- Each response of either kind once, with whether it is good and accepted.
WITH responses AS (
    SELECT 'query' AS origin, * FROM query_responses
    UNION
    SELECT 'block' AS origin, * FROM block_responses
), parsed AS (
    SELECT *,
           if(try(json_type(body)) = 'OBJECT', body, NULL) AS envelope,
           coalesce(http_status = 200 AND json_type(envelope, '$.results') = 'ARRAY', false) AS good
    FROM responses
)
SELECT *,
       count(*) FILTER (WHERE good) OVER (
           PARTITION BY origin, source_id, fetch_id ORDER BY page_no) = page_no + 1 AS accepted,
       min(fetch_id) OVER (PARTITION BY origin, source_id) = fetch_id AS is_first_fetch,
       max(fetch_id) OVER (PARTITION BY origin, source_id) = fetch_id AS is_latest_fetch
FROM parsed
