"""Window calculations over groups that may be too large for one task.

Each group is split into ordered *chunks*, such as the hours of an edit history. Rows are sorted
only within their chunk, and only per-chunk summaries are sorted across the group. ``chunk`` must be
non-decreasing in the ``order`` column, and ``order`` must be unique within a group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    lag,
    lead,
    least,
    spark_partition_id,
    when,
    zeroifnull,
)

from pageloom.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding or all following rows, excluding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum of ``value`` over the preceding rows; 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right), asc
    )


def min_after(value: Column) -> RunningAggregate:
    """Define a running minimum of ``value`` over the following rows; null for the last row."""
    return RunningAggregate(value, F.min, least, desc)


def with_range_bucket(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Add ``_range``, a range partition id usable as a chunk for any distribution of ``order``.

    A group spans only as many buckets as its size requires.
    """
    bucketed = df.repartitionByRange(*keys, order).withColumn(
        "_range", spark_partition_id()
    )
    return materialize(bucketed)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    chunk: Column,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within the groups defined by ``keys``, which must be non-null."""

    def aggregate_preceding(
        spec: RunningAggregate,
        value: Column,
        partition_by: Sequence[str],
        order_by: str,
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(spec.direction(order_by))
        return spec.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    chunk_key = [*keys, "_chunk"]
    chunked = df.withColumn("_chunk", chunk)
    chunk_totals = chunked.groupBy(*chunk_key).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    preceding_totals = chunk_totals.withColumns(
        {
            name: aggregate_preceding(spec, col(name), keys, "_chunk")
            for name, spec in aggregates.items()
        }
    )
    combined = {
        name: spec.combine(
            aggregate_preceding(spec, spec.value, chunk_key, order), col(name)
        )
        for name, spec in aggregates.items()
    }
    return (
        chunked.join(preceding_totals, chunk_key).withColumns(combined).drop("_chunk")
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    chunk: Column,
    column: str,
    name: str,
) -> DataFrame:
    """Add the previous row's ``column`` as ``name``; null for the first row of a group."""
    chunk_window = Window.partitionBy(*keys, chunk).orderBy(order)
    is_first = lag(order).over(chunk_window).isNull()
    is_last = lead(order).over(chunk_window).isNull()
    lagged = df.withColumns(
        {
            name: lag(column).over(chunk_window),
            "_opens": is_first,
            "_inside": when(~is_first & ~is_last, chunk),
        }
    )
    # The first and last rows of a group's chunks share one window partition (null ``_inside``);
    # interior rows stay partitioned by chunk.
    boundary_window = Window.partitionBy(*keys, "_inside").orderBy(order)
    previous = when(col("_opens"), lag(column).over(boundary_window)).otherwise(
        col(name)
    )
    return lagged.withColumn(name, previous).drop("_opens", "_inside")
