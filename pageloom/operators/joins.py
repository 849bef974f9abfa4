"""Equi-joins that stay parallel when the join key is skewed."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    getbit,
    shiftright,
    struct,
    substring,
)

from pageloom.functions.expressions import quote
from pageloom.sources.scratch import materialize

logger = logging.getLogger(__name__)

_KEY_HASH, _PLACE = "_key_hash", "_row_place"
# Maximum number of bitmaps to broadcast. Each takes 4 KB and covers 32,768 rows of a file.
_BROADCAST_BITMAPS = 16_384


def skew_join(
    rows: DataFrame, other: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns so that adaptive query execution can split hot keys in ``rows``.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream
    operator relies on its partitioning; next to an aggregation on the same key, the optimization is
    silently skipped. Adding a hash of the keys to the join condition gives the join its own
    partitioning, so the split is always allowed. The hash also sorts faster than long ids. No
    broadcast is forced: Spark uses one only when it finds a side small enough.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = (
        f"xxhash64({', '.join(f'string({quote(key)})' for key in keys)}) AS {_KEY_HASH}"
    )
    left = rows.selectExpr("*", key_hash)
    right = other.selectExpr("*", key_hash)
    return left.join(right, [_KEY_HASH, *keys], how).drop(_KEY_HASH)


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, left, semi or anti join on same-named columns using null-safe equality."""
    renames = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(renamed)) for key, renamed in renames.items()]
    return rows.join(other.withColumnsRenamed(renames), conditions, how).drop(
        *renames.values()
    )


def filter_join_by_row_position(
    stored: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a semi or anti ``null_safe_join`` that shuffles only the keys of a wide Parquet scan.

    The key columns are joined on their own, and the file positions of the matching rows are encoded
    as bitmaps that filter a second scan. At one bit per row, the bitmaps can be broadcast at much
    larger scale than the keys. If there are still too many, a shuffle join is used instead.
    """
    metadata = stored.metadataColumn("_metadata")
    row_number = metadata["row_index"] + 1
    position = struct(
        metadata["file_path"].alias("file"),
        bitmap_bucket_number(row_number).alias("block"),
        bitmap_bit_position(row_number).cast("int").alias("bit"),
    )
    indexed = stored.select("*", position.alias(_PLACE))
    matches = null_safe_join(
        indexed.select(*keys, _PLACE), other.select(*keys), keys, "left_semi"
    )
    by_block = matches.select(f"{_PLACE}.*").groupBy("file", "block")
    bitmaps = materialize(by_block.agg(bitmap_construct_agg("bit").alias("bits")))
    if bitmaps.count() <= _BROADCAST_BITMAPS:
        bitmaps = broadcast(bitmaps)

    file, block, bit = (indexed[_PLACE][name] for name in ("file", "block", "bit"))
    byte = conv(F.hex(substring(bitmaps["bits"], shiftright(bit, 3) + 1, 1)), 16, 10)
    is_set = getbit(byte.cast("int"), bit % 8) == 1
    conditions = [file == bitmaps["file"], block == bitmaps["block"], is_set]
    return indexed.join(bitmaps, conditions, how).drop(_PLACE)


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str, table_key: str, optional: bool = False
) -> DataFrame:
    """Left join ``rows`` to the lookup ``table`` where ``key`` equals ``table_key``.

    A column present on both sides is returned as ``<name>_x`` from ``rows`` and ``<name>_y`` from
    ``table``. A missing key column raises ``ValueError``, unless the lookup is ``optional``, in
    which case a warning is logged and the join is skipped.
    """
    missing = [
        name for name, df in ((key, rows), (table_key, table)) if name not in df.columns
    ]
    if missing and not optional:
        raise ValueError(
            f"the lookup of {table_key} needs the missing column {missing[0]}"
        )
    if missing:
        logger.warning(
            "Skipped the lookup of %s: there is no column %s", table_key, missing[0]
        )
        return rows

    common_cols = set(rows.columns) & set(table.columns)

    def prepare_side(df: DataFrame, key_col: str, suffix: str) -> DataFrame:
        renames = {name: name + suffix for name in common_cols}
        return df.selectExpr("*", f"{quote(key_col)} AS _link").withColumnsRenamed(
            renames
        )

    joined = skew_join(
        prepare_side(rows, key, "_x"),
        prepare_side(table, table_key, "_y"),
        "_link",
        "left",
    )
    return joined.drop("_link")
