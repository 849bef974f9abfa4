WITH changed AS (
    SELECT DISTINCT entity, page_id, true AS is_changed
    FROM (SELECT entity, page_id, doc, -1 AS sign FROM first_catalog_gold
          UNION ALL
          SELECT entity, page_id, doc, 1 FROM followed_gold)
    GROUP BY entity, page_id, doc
    HAVING sum(sign) != 0
)
SELECT * EXCLUDE (doc, is_changed), is_changed IS true AS loaded_now
FROM followed_gold LEFT JOIN changed USING (entity, page_id)
