SELECT * FROM stream_sync_gold
