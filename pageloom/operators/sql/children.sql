SELECT * EXCLUDE (is_first_fetch, is_latest_fetch) FROM listed_blocks WHERE is_latest_fetch
