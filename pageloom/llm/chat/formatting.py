"""Render a DataFrame of conversation turns with a compiled template, and parse the output back."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pageloom.llm.chat import chatml
from pageloom.llm.chat.compiler import compile_template
from pageloom.llm.chat.splitting import rewrite_for_parts
from pageloom.llm.chat.syntax import parse
from pageloom.llm.kernels.text import blocks_of
from pageloom.llm.workspace import settle
from pageloom.operators.joins import skew_join

# Maximum number of turns rendered in one part.
TURNS_PER_PART = 1024

_PARTS_PER_BATCH = 64
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "stretch": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def format_conversations(
    turns_df: DataFrame,
    template: str = chatml.TEMPLATE,
    constants: Mapping[str, object] | None = None,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``text`` and ``loss_spans``.

    The template receives ``messages``, each with a ``role`` and a ``content``. To bound task memory
    on long conversations, turn numbers are bucketed into ranges of ``part_turns`` (the ``stretch``
    column). Buckets are rendered independently, in parts of at most that many rows. Each output row
    is one part. Concatenating parts by ``stretch`` and ``part`` gives the full conversation, and
    ``is_whole`` flags the common single-part case. The text does not depend on ``part_turns``: if
    the template needs context outside its part, such as ``messages[0]`` or ``loop.index``,
    conversations are not split.

    A null role or text is treated as an empty string. Null turn numbers sort last, ties are broken
    by role and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id``
    are dropped, other columns are ignored, and empty input produces empty output.
    """
    constants = {**chatml.CONSTANTS, **(constants or {})}
    render, bucket_expr = compile_template(template, constants, chatml.FILTERS), "0L"
    if part_template := rewrite_for_parts(parse(template)):
        render = compile_template(part_template, constants, chatml.FILTERS)
        bucket_expr = f"coalesce(bigint(turn) DIV {part_turns}, {2**63 - 1})"
    bucketed_df = turns_df.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        f"{bucket_expr} AS stretch",
        "turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS content",
    )
    bounds_df = bucketed_df.groupBy("conv_id").agg(
        F.min("stretch").alias("first"), F.max("stretch").alias("last")
    )
    flagged_df = skew_join(
        bucketed_df, settle(bounds_df.where("first < last")), "conv_id", "left"
    ).selectExpr(
        *bucketed_df.columns,
        "first IS NULL OR stretch = first AS opens",
        "last IS NULL OR stretch = last AS closes",
    )

    def render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for key, rows in groupby(
            _iter_rows(batches, "content"), itemgetter("conv_id", "stretch")
        ):
            chunks = batched(rows, part_turns) if part_template else iter([list(rows)])
            part_index = 0
            next_chunk = next(chunks)
            while chunk := next_chunk:
                next_chunk = next(chunks, None)
                is_first = chunk[0]["opens"] and not part_index
                is_last = chunk[0]["closes"] and not next_chunk
                messages = [
                    {"role": row["role"], "content": row["content"]} for row in chunk
                ]
                text, spans = render(
                    {"messages": messages, "opens": is_first, "closes": is_last}
                )
                yield dict(
                    zip(
                        _FORMATTED_SCHEMA.names,
                        (*key, part_index, is_first and is_last, text, spans),
                    )
                )
                part_index += 1

    sorted_df = flagged_df.repartition("conv_id", "stretch").sortWithinPartitions(
        "conv_id", "stretch", "turn", "role", "content"
    )
    return _map_rows(sorted_df, render_parts, _FORMATTED_SCHEMA)


def digest_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse conversations in the default format and compute digests of their turns and loss text.

    Digests that match the input's prove that the format is lossless. Single-part conversations are
    hashed map-side, so only their digests are shuffled. Multi-part conversations shuffle their text
    too and stream it through one hasher, since partial SHA-256 digests cannot be merged.
    """
    count_cols = ("n_turns", "loss_chars", "formatted_chars")
    hash_cols = ("turns_sha256", "loss_sha256")
    part_fields = [
        _FORMATTED_SCHEMA.field(name) for name in ("stretch", "part", "is_whole")
    ]

    def parse_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in _iter_rows(batches, "text"):
            text, turns = row["text"], chatml.parse_turns(row["text"])
            turns_text = "".join(f"{role}\n{content}\n" for role, content in turns)
            span_texts = (
                text[span["start"] : span["end"]] for span in row["loss_spans"]
            )
            loss_text = "".join(map(chatml.unescape_markers, span_texts))
            row |= zip(count_cols, (len(turns), len(loss_text), len(text)))
            for name, value in zip(hash_cols, (turns_text, loss_text)):
                row[name] = (
                    hashlib.sha256(value.encode()).hexdigest()
                    if row["is_whole"]
                    else value
                )
            yield row

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        by_conversation = groupby(
            _iter_rows(batches, hash_cols[0]), itemgetter("conv_id", "is_whole")
        )
        for (conv_id, is_whole), rows in by_conversation:
            if is_whole:
                yield from rows
                continue
            totals, hashers = dict.fromkeys(count_cols, 0), {
                name: hashlib.sha256() for name in hash_cols
            }
            for row in rows:
                totals = {name: total + row[name] for name, total in totals.items()}
                for name, hasher in hashers.items():
                    hasher.update(row[name].encode())
            digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
            yield {"conv_id": conv_id, **totals, **digests}

    parsed_df = _map_rows(
        formatted_df, parse_parts, pa.schema([*_DIGEST_SCHEMA, *part_fields])
    )
    sorted_df = parsed_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "stretch", "part"
    )
    return _map_rows(sorted_df, merge_parts, _DIGEST_SCHEMA)


def _iter_rows(batches: Iterable[pa.RecordBatch], text_column: str) -> Iterator[dict]:
    for block in blocks_of(batches, text_column):
        yield from block.to_pylist()


def _map_rows(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(func(batches), _PARTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return df.mapInArrow(map_partition, from_arrow_schema(schema))
