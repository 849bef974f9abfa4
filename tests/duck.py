"""Run the library's SQL statements in DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa

from pageloom.statements import build_statement


def run_statement(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named statement against the Parquet tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(build_statement(name)).to_arrow_table()
