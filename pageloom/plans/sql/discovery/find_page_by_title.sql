WITH named AS (
    SELECT * FROM landed_pages
    WHERE is_latest_fetch AND regexp_full_match(
        properties ->> '$.Name.title[0].plain_text',
        '[\s\v\x{85}\pZ]*Offer Evaluation[\s\v\x{85}\pZ]*')
)
SELECT table_id, first(page_id ORDER BY page_no, pos) AS page_id
FROM (SELECT DISTINCT source_id AS table_id FROM query_responses)
LEFT JOIN named USING (table_id)
GROUP BY ALL
