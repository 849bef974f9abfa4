"""The warehouse table: flattened rows for all entities, loaded from JSON Lines exports."""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, expr, from_json, lit, size, when
from pyspark.sql.types import StringType, StructField, StructType

from pageloom.functions.expressions import folder_name_sql, quote
from pageloom.functions.text import ITEM_SEPARATOR
from pageloom.model import Template, get_entity_names
from pageloom.operators import exports, versions
from pageloom.operators.joins import skew_join
from pageloom.operators.ordered import sum_before, with_running_aggregates
from pageloom.sources.scratch import materialize
from pageloom.sources.versioned import VersionedTable
from pageloom.template import TEMPLATE

logger = logging.getLogger(__name__)

# Number of load IDs per chunk when computing the load report's running totals.
_LOADS_PER_CHUNK = 4096
# Maximum number of batch signatures collected to the driver at a time.
_SIGNATURES_AT_ONCE = 1000
# Commit metadata key prefixes for mixed-type columns and per-entity row counts.
_MIXED, _ROWS = "mixed ", "rows "
# Rows whose entity is not in the template are counted under this name.
OTHER_ENTITIES = ""

_SCHEMA_CHANGE_SCHEMA = pa.schema(
    {"load_id": pa.int64(), "new_columns": pa.string(), "new_count": pa.int32()}
)


class Warehouse:
    """The warehouse table under ``path``, plus a quarantine table of lines with a ``reason``.

    The table is partitioned by entity and by a hash bucket of the page ID. Deletes rewrite only the
    affected partitions (copy-on-write), so reads are plain scans. When a field arrives from gold
    with multiple types, its column is widened to string; with ``keep_types``, the field gets one
    column per type instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        template: Template = TEMPLATE,
        keep_types: bool = False,
    ) -> None:
        self.spark = spark
        self.entities = get_entity_names(template)
        self._keep_types = keep_types
        self._keyed = partial(versions.with_own_version, entities=self.entities)
        self.table = VersionedTable(
            spark,
            f"{path}/rows",
            versions.PAGE_VERSION_KEY,
            self._keyed,
            partition=folder_name_sql("entity", self.entities),
            spread_by="_page_id",
        )
        self.set_aside = VersionedTable(spark, f"{path}/set_aside")

    def start_with(self, rows: DataFrame | None = None) -> None:
        """Create the table if it does not exist, either empty or seeded with ``rows``."""
        if not self.table.exists():
            empty_table_sql = (
                "SELECT bigint(NULL) AS load_id, string(NULL) AS entity LIMIT 0"
            )
            self.table.replace(
                self.spark.sql(empty_table_sql)
                if rows is None
                else self.table.gather(rows)
            )

    def read(self) -> DataFrame:
        """Read the table with each row's ``_page_id`` and ``_version`` added."""
        return self._keyed(self.table.read())

    def row_counts(self) -> dict[str, int]:
        """Return the row count per entity.

        Uses the counts saved by ``replace_pages``, and scans the table only after other writes.
        """
        latest = self.table.latest()
        entity_names = (*self.entities, OTHER_ENTITIES)
        if self._is_tidy():
            return {name: latest.marks.get(_ROWS + name, 0) for name in entity_names}
        counts = self._count(self.table.read().selectExpr("entity", "1 AS count"))
        return {name: counts[name] for name in entity_names}

    def names_of_several_types(self) -> list[str]:
        """Return the names of record fields that have been seen with more than one type."""
        marks = self.table.latest().marks
        mixed_type_names = {
            key.removeprefix(_MIXED) for key in marks if key.startswith(_MIXED)
        }
        return sorted(
            mixed_type_names | exports.names_of_several_types(self.table.schema())
        )

    def append_batches(
        self, lines: DataFrame, skip_known_versions: bool = False
    ) -> DataFrame:
        """Append the batches in ``lines`` in ``load_id`` order and return a per-batch report.

        A batch with no records is ``empty``. A batch is ``rejected`` if a field has two types, or
        a type that conflicts with its column at that point. Any other batch is ``loaded`` and may
        add columns. Lines are parsed once and appended once, so the number of Spark jobs does not
        depend on the number of batches. Nothing is appended to the table unless a batch is loaded.
        """
        self.start_with()
        existing_df = self.table.read()
        parsed_df = materialize(exports.parse_batches(lines))
        profiles = materialize(exports.profile_batches(parsed_df))
        schema, schema_changes_df, totals = _validate_batches(
            profiles, existing_df.schema
        )
        batches = profiles.withColumn("fits", _matches_schema(schema))

        if totals["bad_lines"]:
            malformed_df = parsed_df.filter("line_text IS NOT NULL").select(
                *lines.columns
            )
            self.set_aside.append(malformed_df.withColumn("reason", lit("bad_line")))
        appended_df = existing_df.limit(0)
        if totals["records"]:
            valid_load_ids = batches.filter("fits").select("load_id")
            rows = exports.records_to_rows(
                skew_join(parsed_df, valid_load_ids, "load_id", "left_semi"), schema
            )
            if skip_known_versions:
                rows = self._keyed(materialize(rows))
                rows = versions.drop_known_versions(rows, self._keyed(existing_df))
            appended_df = self.table.append(
                self.table.gather(rows.drop("_page_id", "_version"))
            )
        batches = batches.join(schema_changes_df, "load_id", "left")
        return _build_load_report(
            batches.join(appended_df.groupBy("load_id").count(), "load_id", "left"),
            existing_df,
        )

    def upsert_batches(self, lines: DataFrame) -> DataFrame:
        """Append new page versions, then deduplicate if any batch was loaded.

        A page's latest version is never deleted, so deduplicating once at the end is equivalent to
        deduplicating after every batch. Partitions with no superseded rows are not rewritten.
        """
        report = self.append_batches(lines, skip_known_versions=True)
        if not report.filter("outcome = 'loaded'").isEmpty():
            superseded_df = materialize(versions.find_superseded_versions(self.read()))
            if not superseded_df.isEmpty():
                self.table.delete_and_append(superseded_df, self.table.read(parts=()))
        return report

    def typed_rows(
        self,
        lines: DataFrame,
        field_types: Mapping[str, set[str]],
        cased_names: Iterable[str],
    ) -> tuple[DataFrame, dict]:
        """Parse lines with known ``field_types`` into table rows and the marks to commit with them.

        No lines are rejected. Unless ``keep_types`` is set, an existing column that receives a
        different type is first rewritten as a string column. ``cased_names`` lists the field names
        in ``lines`` that are not all lowercase.
        """
        marks, target_types = {}, field_types
        if not self._keep_types:
            stored_types, mixed_type_names = (
                exports.get_record_types(self.table.schema()),
                self.names_of_several_types(),
            )
            mixed_type_names = set(mixed_type_names) | {
                name
                for name, types in field_types.items()
                if types != {stored_types.get(name, min(types))}
            }
            target_types = {
                name: {"text"} if name in mixed_type_names else types
                for name, types in field_types.items()
            }
            marks = {_MIXED + name: 1 for name in mixed_type_names}
            self._retype_as_text(mixed_type_names, marks)
        schema = exports.add_typed_columns(self.table.schema(), target_types)
        return (
            exports.parse_with_known_types(lines, schema, field_types, cased_names),
            marks,
        )

    def replace_pages(
        self,
        pages: DataFrame,
        rows: DataFrame,
        incoming_counts: Mapping[str, int],
        **marks: int,
    ) -> Counter[str]:
        """Atomically replace the rows of ``pages`` with ``rows`` and delete superseded versions.

        ``rows`` must have one version per page, and ``incoming_counts`` is its row count per entity.
        Returns the deleted row count per entity. Other pages are checked only if another operation
        has written to the table since the last call.
        """
        existing_df = (
            self._keyed(self.table.read_beside(pages))
            if self._is_tidy()
            else self.read()
        )
        existing_df = existing_df.select(*versions.PAGE_VERSION_KEY)
        delete_keys = skew_join(
            existing_df, pages, versions.ENTITY_PAGE_KEY, "left_semi"
        )
        delete_keys = delete_keys.groupBy(*versions.PAGE_VERSION_KEY).count()
        if not self._is_tidy():
            other_pages_df = skew_join(
                existing_df, pages, versions.ENTITY_PAGE_KEY, "left_anti"
            )
            delete_keys = delete_keys.unionByName(
                versions.find_superseded_versions(other_pages_df)
            )
        delete_keys = materialize(delete_keys)

        deleted_counts = self._count(delete_keys)
        for entity, previous_count in self.row_counts().items():
            marks[_ROWS + entity] = (
                previous_count + incoming_counts.get(entity, 0) - deleted_counts[entity]
            )
        self.table.delete_and_append(
            delete_keys, rows, **marks, tidied_in=self.table.latest().number + 1
        )
        return deleted_counts

    def upsert_lines(self, lines: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch into a deduplicated table, validating each line independently.

        The warehouse and quarantine tables each record their last batch ID, so replayed batches
        are skipped.
        """
        table_df = self.table.read()
        validated_df = materialize(exports.validate_lines(lines, table_df.schema))
        if batch_id > self.set_aside.latest().marks.get("batch", -1):
            invalid_df = validated_df.filter("_unusable IS NOT NULL").select(
                "_unusable.*"
            )
            self.set_aside.append(invalid_df, batch=batch_id)
        if batch_id > self.table.latest().marks.get("batch", -1):
            valid_df = validated_df.filter("_unusable IS NULL").drop("_unusable")
            existing_df = self._keyed(self.table.read_beside(valid_df))
            superseded_df = materialize(
                versions.find_superseded_by_incoming(self._keyed(valid_df), existing_df)
            )
            latest_df = skew_join(
                self._keyed(valid_df),
                superseded_df,
                versions.PAGE_VERSION_KEY,
                "left_anti",
            )
            self.table.delete_and_append(
                superseded_df, latest_df.to(valid_df.schema), batch=batch_id
            )

    def deduplicate(self) -> None:
        """Rewrite the table without the rows of superseded page versions."""
        self.table.replace(self.table.gather(versions.drop_superseded(self.read())))

    def remove_replays(self) -> DataFrame:
        """Delete duplicate rows replayed by later loads and return the affected page versions."""
        rows = self.read()
        replayed_df = materialize(versions.find_replayed_versions(rows))
        deduplicated_df = versions.drop_replays(rows, replayed_df).drop(
            "_page_id", "_version"
        )
        self.table.replace(self.table.gather(deduplicated_df))
        return replayed_df

    def _is_tidy(self) -> bool:
        """Return whether ``replace_pages`` made the last data change, so its counts are current."""
        latest = self.table.latest()
        return latest.marks.get("tidied_in", 0) >= latest.changed_in

    def _count(self, df: DataFrame) -> Counter[str]:
        """Sum ``count`` per template entity, grouping the rest under ``OTHER_ENTITIES``."""
        entity = when(col("entity").isin(*self.entities), col("entity"))
        return Counter(
            dict(df.groupBy(entity.otherwise(OTHER_ENTITIES)).sum("count").collect())
        )

    def _retype_as_text(self, field_names: set[str], marks: dict[str, int]) -> None:
        casts = {
            column.name: _cast_to_string(column)
            for column in self.table.schema()
            if exports.record_name(column) in field_names
            and column.dataType != StringType()
        }
        if casts:
            existing_df = self.table.read()
            columns = [
                casts.get(name, col(quote(name))) for name in existing_df.columns
            ]
            self.table.replace(existing_df.select(*columns), **marks)


def _cast_to_string(column: StructField) -> Column:
    value = col(quote(column.name)).cast("variant").cast("string")
    return value.alias(column.name, metadata=column.metadata)


def _validate_batches(
    profiles: DataFrame, schema: StructType
) -> tuple[StructType, DataFrame, Counter[str]]:
    """Return the evolved schema, the columns added by each batch, and totals across all batches.

    The totals count ``bad_lines`` and the ``records`` to load. Column types never change, so all
    batches with the same signature have the same outcome as the first, and only the new columns
    need to be kept in memory.
    """
    known_types, added_types, schema_changes, totals = (
        exports.get_record_types(schema),
        {},
        [],
        Counter(),
    )
    for row in _iter_signatures(profiles):
        batch_types = dict(row.signature)
        totals["bad_lines"] += row.bad_lines
        if any(
            known_types.get(name, batch_types[name]) != field_type
            for name, field_type in row.signature
        ):
            logger.warning(
                "Load %d and any like it are rejected: a type clashes", row.first_load
            )
            continue
        totals["records"] += row.records
        if new_fields := {
            name: field_type
            for name, field_type in batch_types.items()
            if name not in known_types
        }:
            known_types, added_types = (
                known_types | new_fields,
                added_types | new_fields,
            )
            change = (row.first_load, ITEM_SEPARATOR.join(new_fields), len(new_fields))
            schema_changes.append(dict(zip(_SCHEMA_CHANGE_SCHEMA.names, change)))
    schema_changes_df = profiles.sparkSession.createDataFrame(
        pa.Table.from_pylist(schema_changes, _SCHEMA_CHANGE_SCHEMA)
    )
    return exports.add_columns(schema, added_types), schema_changes_df, totals


def _iter_signatures(profiles: DataFrame) -> Iterator[Row]:
    """Yield the distinct signatures ordered by first load, collecting them in bounded chunks."""
    signatures_df = remaining_df = profiles.groupBy("signature").agg(
        F.min("load_id").alias("first_load"),
        F.sum("records").alias("records"),
        F.sum("bad_lines").alias("bad_lines"),
    )
    while True:
        rows = remaining_df.orderBy("first_load").limit(_SIGNATURES_AT_ONCE).collect()
        yield from rows
        if len(rows) < _SIGNATURES_AT_ONCE:
            return
        remaining_df = signatures_df.filter(col("first_load") > rows[-1].first_load)


def _matches_schema(schema: StructType) -> Column:
    """Check that every field in a batch's ``signature`` matches a column by name and type."""
    column_specs = [
        f"{field_type} {name}"
        for name, field_type in exports.get_record_types(schema).items()
    ]
    batch_fields = expr(
        "transform(signature, field -> concat(field.type, ' ', field.name))"
    )
    schema_fields = from_json(lit(json.dumps(column_specs)), "array<string>")
    return size(array_except(batch_fields, schema_fields)) == 0


def _build_load_report(batches: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Report each batch's outcome and the table's row and column counts after it."""
    batch_stats_df = batches.selectExpr(
        "load_id",
        "CASE WHEN records = 0 THEN 'empty' WHEN fits THEN 'loaded' ELSE 'rejected' END AS outcome",
        "records",
        "bad_lines",
        "coalesce(new_columns, '') AS new_columns",
        "coalesce(new_count, 0) AS more_columns",
        "coalesce(count, 0) AS more_rows",
    )
    running_totals_df = with_running_aggregates(
        batch_stats_df,
        keys=[],
        order="load_id",
        chunk=expr(f"load_id div {_LOADS_PER_CHUNK}"),
        rows_before=sum_before(col("more_rows")),
        columns_before=sum_before(col("more_columns")),
    )
    return running_totals_df.selectExpr(
        *batch_stats_df.columns[:5],
        f"{existing_df.count()} + rows_before + more_rows AS table_rows",
        f"int({len(existing_df.columns)} + columns_before + more_columns) AS table_columns",
    )
