"""Gold rows large enough to fill several sizable files, with synthetic hashes as names."""

FILES, ROWS_PER_FILE = 3, 100


def make_large_levels_df(spark):
    name_expr = "array_join(transform(sequence(1, 400), n -> sha2(string(id * 1000 + n), 512)), '')"
    return spark.range(0, FILES * ROWS_PER_FILE, 1, FILES).selectExpr(
        "'Levels' AS entity", "string(id) AS LevelsID", f"{name_expr} AS LevelsName"
    )


def single_core_session(spark):
    """Return a session that splits files by size only, as Spark does once all cores are in use."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


def row_counts_by_file(table):
    """Count rows per file. Each task writes its own files, so no count exceeds a task's rows."""
    files_df = table.read().selectExpr("input_file_name() AS file")
    return [count for _, count in files_df.groupBy("file").count().collect()]
