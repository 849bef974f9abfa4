SELECT table_name, list(delay ORDER BY delay) AS delays
FROM (SELECT table_name, (epoch_us(min(landed_at)) - epoch_us(last_edited_time)) / 1e6 AS delay
      FROM table_pages GROUP BY table_name, page_id, last_edited_time)
GROUP BY ALL
