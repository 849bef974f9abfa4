"""A versioned, partitioned Parquet table with atomic commits.

Overwriting a directory exposes a partially written table. Instead, each write goes to its own
directory, ``data/_write=<id>/``, and then commits a small manifest listing the table's partitions.
Readers see the latest manifest, and a failed run commits none. A read is a single Parquet scan with
Spark's normal partition discovery and pruning. Deletes rewrite the affected partitions.

A table supports one writer at a time and never deletes files: ``unused_folders`` lists the
directories that a retention job can remove.
"""

from __future__ import annotations

import json
import math
import sys
import uuid
from collections.abc import Callable, Container, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType

from pageloom.functions.expressions import text_literal
from pageloom.operators.joins import filter_join_by_row_position
from pageloom.session import ScopedSparkConf
from pageloom.sources import files
from pageloom.sources.scratch import PARQUET_CODEC, materialize

BUCKETS_SETTING = "spark.pageloom.buckets"
# If BUCKETS_SETTING is unset, a new table gets one bucket per this many shuffle partitions.
_PARTITIONS_PER_BUCKET = 200
# A row group is read by a single task and can hold millions of wide rows if they are mostly null.
# Cap each file at this many cells, but never set the cap below this many rows.
_FILE_CELLS, _LEAST_FILE_ROWS = 8_000_000, 20_000

_WRITE = "_write"
_BUCKET = "_bucket"
_PART = "_part"

# Keeping one writer open per partition avoids a per-task sort, which would spill on wide rows.
_write_conf = ScopedSparkConf({"spark.sql.maxConcurrentOutputFileWriters": "32"})


@dataclass(frozen=True)
class Version:
    """The manifest of a table version. Version 0 represents a table that does not exist yet.

    ``layout`` maps each partition column to its SQL expression. ``live`` lists the active
    partitions, each as a write ID followed by its partition values. ``marks`` is integer metadata
    committed with the data, such as the last streaming batch ID. ``changed_in`` is the latest
    version that changed anything other than ``marks``.
    """

    number: int = 0
    changed_in: int = 0
    schema: dict = field(default_factory=StructType().jsonValue)
    layout: dict[str, str] = field(default_factory=dict)
    live: list[str] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)


def after(version_number: int) -> range:
    """Return the range of version numbers greater than ``version_number``."""
    return range(version_number + 1, sys.maxsize)


class VersionedTable:
    """A table at ``path`` that supports overwrite, append, and upsert or delete by ``key``.

    Rows are partitioned by ``partition`` and by a hash bucket of the ``spread_by`` column.
    ``partition`` is a SQL expression that must yield a short, non-null value made of letters, digits
    and dashes. Both must be derivable from the key, and both are fixed until the table is
    overwritten. ``with_key`` adds the key columns to rows that do not store them, and ``sort_by``
    lists the SQL expressions that each file is sorted by.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        with_key: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        partition: str | None = None,
        spread_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._with_key = with_key
        self._sort_by = sort_by
        self._layout = {}
        self.buckets = _bucket_count(spark) if spread_by else 1
        if self.buckets > 1:
            self._layout[_BUCKET] = (
                f"string(pmod(xxhash64({spread_by}), {self.buckets}))"
            )
        if partition:
            self._layout[_PART] = f"string({partition})"

    def latest(self) -> Version:
        """Return the latest committed version, or version 0 if there is none."""
        path = files.last_glob_match(self.spark, f"{self.path}/versions/*.json")
        return self._load(path) if path else Version(layout=self._layout)

    def version(self, version_number: int | None = None) -> Version:
        """Return a committed version, by default the latest."""
        version = (
            self.latest()
            if version_number is None
            else self._load(self._pointer_path(version_number))
        )
        if version.number == 0:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return version

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.latest().number > 0

    def schema(self) -> StructType:
        """Return the merged schema of all writes without opening any data files."""
        return StructType.fromJson(self.version().schema)

    def read(
        self,
        version_number: int | None = None,
        parts: Container[str] | None = None,
        written_by: Container[int] = after(0),
    ) -> DataFrame:
        """Read a snapshot, by default the latest. Later commits do not affect the result.

        ``parts`` restricts the read to the given values of ``partition``. ``written_by`` restricts
        it to files written by the given versions, including any rows those versions rewrote.
        """
        version = self.version(version_number)
        partitions = [
            name for name in version.live if int(name.partition("-")[0]) in written_by
        ]
        if parts is not None:
            partitions = [
                name for name in partitions if name.rpartition("/")[2] in parts
            ]
        return self._scan(version, partitions)

    def read_beside(
        self, rows: DataFrame, version_number: int | None = None
    ) -> DataFrame:
        """Read only the partitions that ``rows`` map to."""
        version = self.version(version_number)
        partitions = (
            self._partitions_of(rows, version) if version.layout else version.live
        )
        return self._scan(version, partitions)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` by the partition columns to avoid writing many small files."""
        layout = self.latest().layout
        return self._partitioned(rows, layout).hint("rebalance", *layout).drop(*layout)

    def gather_buckets(self, rows: DataFrame) -> DataFrame:
        """Rebalance only for a bucketed table, where each task would write to every bucket."""
        return self.gather(rows) if _BUCKET in self.latest().layout else rows

    def replace(self, rows: DataFrame, **marks: int) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        base = self.latest()
        new_version = replace(base, schema=rows.schema.jsonValue(), layout=self._layout)
        self._publish(
            base, replace(new_version, live=self._write(rows, new_version)), marks
        )

    def mark(self, **marks: int) -> None:
        """Commit ``marks`` without changing any data."""
        base = self.version()
        self._publish(base, base, marks)

    def append(self, rows: DataFrame, **marks: int) -> DataFrame:
        """Append ``rows`` and return them as stored. New columns are null in existing rows."""
        base = self.latest()
        new_version = _evolve_schema(base, rows.schema)
        new_partitions = self._write(rows, new_version)
        if not new_version.layout and self._scan(new_version, new_partitions).isEmpty():
            new_partitions = []
        self._publish(
            base, replace(new_version, live=base.live + new_partitions), marks
        )
        return self._scan(new_version, new_partitions)

    def upsert(self, rows: DataFrame, **marks: int) -> None:
        """Insert ``rows``, replacing all existing rows with the same keys."""
        if self.latest().live:
            rows = materialize(rows)
        self.delete_and_append(self._with_key(rows), rows, **marks)

    def delete_and_append(self, keys: DataFrame, rows: DataFrame, **marks: int) -> None:
        """Delete the rows matching ``keys`` and append ``rows`` in a single commit.

        The remaining rows of the affected partitions are rewritten without a shuffle, and no other
        partition is read. ``keys`` is evaluated twice, so it should be materialized.
        """
        base = self.latest()
        affected_partitions = self._partitions_of(keys, base)
        if not affected_partitions:
            self.append(self.gather_buckets(rows), **marks)
            return
        new_version = _evolve_schema(base, rows.schema)
        existing_df = self._scan(base, affected_partitions)
        retained_df = filter_join_by_row_position(
            self._with_key(existing_df), keys, self.key, "left_anti"
        )
        retained_df = retained_df.drop(
            *(set(retained_df.columns) - set(existing_df.columns))
        )
        rows = retained_df.unionByName(
            self.gather_buckets(rows), allowMissingColumns=True
        )
        new_partitions = self._write(rows, new_version)
        self._publish(
            base,
            replace(
                new_version,
                live=sorted({*base.live} - {*affected_partitions}) + new_partitions,
            ),
            marks,
        )

    def unused_folders(self) -> list[str]:
        """List the partition directories that belong only to older versions or failed runs."""
        version = self.version()
        live_partitions = set(version.live)
        unused_paths = []
        live_write_ids = {name.partition("/")[0] for name in live_partitions}
        for name in files.list_child_names(self.spark, f"{self.path}/data"):
            write_id = name.partition("=")[2]
            candidates = (
                self._written(write_id, version)
                if write_id in live_write_ids
                else [write_id]
            )
            unused_paths += [
                self._folder(name, version)
                for name in candidates
                if name not in live_partitions
            ]
        return sorted(unused_paths)

    def _scan(self, version: Version, partitions: Sequence[str]) -> DataFrame:
        partition_columns = [_WRITE, *version.layout]
        data_fields = [*StructType.fromJson(version.schema)]
        schema = StructType(
            data_fields
            + [StructField(name, StringType()) for name in partition_columns]
        )
        if not partitions:
            return self.spark.read.schema(StructType(data_fields)).parquet().limit(0)

        write_paths = sorted(
            {self._folder(name.partition("/")[0], version) for name in partitions}
        )
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        predicate = f"{_partition_path_sql(partition_columns)} IN ({', '.join(map(text_literal, partitions))})"
        if _PART in version.layout:
            # Always true, but lets Spark infer a partition filter from e.g. ``entity = 'Roles'``.
            predicate += f" AND {_PART} = {version.layout[_PART]}"
        return reader.parquet(*write_paths).filter(predicate).drop(*partition_columns)

    def _partitions_of(self, rows: DataFrame, version: Version) -> list[str]:
        """Return the live partitions that ``rows`` map to. The layout bounds the collect size."""
        if not version.live:
            return []
        paths_df = self._with_key(rows).selectExpr(
            _partition_path_sql(["''", *version.layout.values()])
        )
        target_paths = {path[1:] for (path,) in paths_df.distinct().collect()}
        return [name for name in version.live if name.partition("/")[2] in target_paths]

    def _partitioned(self, rows: DataFrame, layout: dict[str, str]) -> DataFrame:
        keyed_df = self._with_key(rows) if _BUCKET in layout else rows
        partitioned_df = keyed_df.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in layout.items())
        )
        return partitioned_df.drop(*(set(keyed_df.columns) - set(rows.columns)))

    def _write(self, rows: DataFrame, version: Version) -> list[str]:
        write_id = f"{version.number + 1:012d}-{uuid.uuid4().hex[:12]}"
        rows = self._partitioned(rows, version.layout)
        if self._sort_by:
            rows = rows.sortWithinPartitions(*version.layout, *map(expr, self._sort_by))
        max_file_rows = max(_FILE_CELLS // len(rows.columns), _LEAST_FILE_ROWS)
        writer = rows.write.partitionBy(*version.layout).option(
            "maxRecordsPerFile", max_file_rows
        )
        with _write_conf.step(rows.sparkSession):
            writer.parquet(self._folder(write_id, version), compression=PARQUET_CODEC)
        return self._written(write_id, version)

    def _written(self, write_id: str, version: Version) -> list[str]:
        """List the partitions created by a write."""
        depth = len(version.layout) + 1
        pattern = self._folder("/".join([write_id, *["*"] * (depth - 1)]), version)
        split_paths = (
            path.split("/")[-depth:] for path in files.matches(self.spark, pattern)
        )
        return [
            "/".join(segment.partition("=")[2] for segment in segments)
            for segments in split_paths
        ]

    def _publish(
        self, base: Version, new_version: Version, marks: dict[str, int]
    ) -> None:
        version_number = base.number + 1
        changed_in = (
            version_number
            if new_version != base or version_number == 1
            else base.changed_in
        )
        new_version = replace(
            new_version, changed_in=changed_in, marks=base.marks | marks
        )
        if new_version != base:
            manifest_json = json.dumps(
                asdict(replace(new_version, number=version_number))
            )
            files.write_text_atomically(
                self.spark, self._pointer_path(version_number), manifest_json
            )

    def _load(self, path: str) -> Version:
        return Version(**json.loads(files.read_text(self.spark, path)))

    def _pointer_path(self, version_number: int) -> str:
        return f"{self.path}/versions/{version_number:012d}.json"

    def _folder(self, partition: str, version: Version) -> str:
        partition_spec = zip([_WRITE, *version.layout], partition.split("/"))
        return "/".join(
            [
                f"{self.path}/data",
                *(f"{name}={value}" for name, value in partition_spec),
            ]
        )


def _bucket_count(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    configured_buckets = spark.conf.get(BUCKETS_SETTING, None)
    return (
        int(configured_buckets)
        if configured_buckets
        else math.ceil(shuffle_partitions / _PARTITIONS_PER_BUCKET)
    )


def _partition_path_sql(expressions: Sequence[str]) -> str:
    return f"concat_ws('/', {', '.join(expressions)})"


def _evolve_schema(version: Version, incoming_schema: StructType) -> Version:
    """Return ``version`` with new columns appended. Raise ``TypeError`` on a type change."""
    stored_schema = StructType.fromJson(version.schema)
    stored_types = {
        column.name.lower(): column.dataType.simpleString() for column in stored_schema
    }
    for column in incoming_schema:
        old_type = stored_types.get(column.name.lower())
        new_type = column.dataType.simpleString()
        if old_type not in (None, new_type):
            raise TypeError(
                f"column {column.name!r} is stored as {old_type} and cannot take {new_type}"
            )
    new_fields = [
        column for column in incoming_schema if column.name.lower() not in stored_types
    ]
    return replace(
        version, schema=StructType([*stored_schema, *new_fields]).jsonValue()
    )
