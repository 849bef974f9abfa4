"""One JSON Lines dataset per table name.

Table names are user-defined: they may be empty, very long, differ only in case or contain a slash.
Each dataset directory is therefore named with a readable slug and a hash, and an index maps each
table name to its current directory. An overwrite writes new directories and then updates the index,
so readers never see a partially written dataset and other tables' files are left untouched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    regexp_replace,
    substring,
)

from pageloom.sources import files
from pageloom.sources.versioned import VersionedTable

_SLUG_LENGTH = 40
# Broadcast the index if its total file size is at most this threshold.
_SMALL_INDEX_BYTES = 16 << 20


def _dataset_name(table_name: str) -> Column:
    slug = substring(regexp_replace(table_name, "[^A-Za-z0-9]+", "_"), 1, _SLUG_LENGTH)
    return concat_ws("-", slug, md5(table_name))


def _folder(generation: Column, dataset: Column) -> Column:
    return concat(lit("generation="), generation, lit("/dataset="), dataset).alias(
        "folder"
    )


class TableDatasets:
    """Datasets under ``path``, each in a ``records/generation=<id>/dataset=<name>`` partition."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.records_path = f"{path}/records"
        self.index = VersionedTable(spark, f"{path}/index", key=["table_name"])

    def overwrite(self, tables: DataFrame, records: DataFrame) -> None:
        """Replace the dataset of each ``table_name`` in ``tables`` with its ``record`` lines."""
        generation = uuid.uuid4().hex
        dataset = _dataset_name("table_name")
        lines = records.select(dataset.alias("dataset"), "record").hint(
            "rebalance", "dataset"
        )
        lines.write.partitionBy("dataset").text(
            f"{self.records_path}/generation={generation}"
        )
        table_names = tables.select("table_name").distinct()
        self.index.upsert(
            table_names.select("table_name", _folder(lit(generation), dataset))
        )

    def read(self) -> DataFrame:
        """Return the ``table_name`` and ``record`` of every line in the current datasets.

        Lines are joined to the index on their partition path, so dynamic partition pruning scans
        only the current datasets, and only those matching any filter on ``table_name``.
        """
        lines = self.spark.read.schema(
            "value string, generation string, dataset string"
        )
        lines = lines.text(self.records_path).select(
            _folder(col("generation"), col("dataset")), col("value").alias("record")
        )
        if not files.last_glob_match(self.spark, f"{self.records_path}/*/dataset=*"):
            # With no partitions on disk, the text source would reject the partition columns.
            lines = lines.limit(0)
        # Dynamic partition pruning requires a filter on the index side, even an always-true one.
        index = self.index.read().filter("table_name >= ''")
        if files.size_in_bytes(self.spark, *index.inputFiles()) <= _SMALL_INDEX_BYTES:
            index = broadcast(index)
        return lines.join(index, "folder").select("table_name", "record")

    def location(self, table_name: str) -> str | None:
        """Return the directory of a table's current dataset, or None if it has no records."""
        entry = self.index.read().filter(col("table_name") == table_name).first()
        path = f"{self.records_path}/{entry.folder}" if entry else None
        return path if path and files.exists(self.spark, path) else None
