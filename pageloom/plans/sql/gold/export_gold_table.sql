SELECT * FROM build_gold_table
