SELECT * FROM discover_table_catalog WHERE table_name IS DISTINCT FROM 'LeetCode Problems'
