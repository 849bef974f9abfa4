"""Links and groups between two tokenizations, by as-of merges on byte offsets.

Two tokens overlap exactly if one of them starts inside the other. Each token's start therefore
looks up the token of the other side that covers it, and the two directions together give all
*links*. A link whose tokens end at the same byte closes a *group*: the shortest stretch that both
sides spell with whole tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from pageloom.llm.alignment.sides import (
    TokenizerPair,
    TokenBatch,
    load_tokenizer_args,
    concat_groups,
)
from pageloom.llm.corpus import Corpus
from pageloom.llm.kernels.arrays import build_list_column, lengths_to_offsets, find_runs
from pageloom.llm.kernels.text import blocks_of

# Alignment uses on the order of 100 bytes per token, so blocks are smaller than elsewhere.
_BLOCK_BYTES = 1 << 20
# Delimiter after an id: within one side of a group, then at the end of side A, a group and a text.
_ID_DELIMITERS = (",", "|", ";", "")

_ALIGNMENT_SCHEMA = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string,"
    " pairs array<struct<a_id: int, b_id: int, links: int>>"
)
_TOKEN_ARRAY_TYPE = "array<struct<id: int, start: int, end: int>>"
_DETAILS_SCHEMA = f"a_tokens {_TOKEN_ARRAY_TYPE}, b_tokens {_TOKEN_ARRAY_TYPE}, links array<struct<a: int, b: int>>"


@dataclass(frozen=True)
class Alignment:
    """Links for a batch of texts in reading order, as token indices into ``a`` and ``b``."""

    a: TokenBatch
    b: TokenBatch
    from_a: np.ndarray
    from_b: np.ndarray

    @classmethod
    def of(cls, a: TokenBatch, b: TokenBatch) -> Alignment:
        """Link two tokenizations of the same bytes."""
        left, right = (
            pd.DataFrame(
                {
                    "row": side.rows,
                    "start": side.borders[:-1],
                    name: np.arange(len(side.ids)),
                },
                copy=False,
            )
            for name, side in (("a", a), ("b", b))
        )
        matches = [
            pd.merge_asof(starts, tokens, on="start", by="row", direction="backward")
            for starts, tokens in ((left, right), (right, left))
        ]
        links = np.concatenate(
            [m["a"].to_numpy() << 32 | m["b"].to_numpy() for m in matches]
        )
        # A stable sort merges the two sorted halves. Then deduplicate, since tokens with the same
        # start offset match in both directions.
        links.sort(kind="stable")
        links = links[find_runs(links)[0]]
        return cls(a, b, links >> 32, links & 0xFFFFFFFF)

    def summary(self, id_strings: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Return each text's token, group and link counts, serialized groups and id pairs."""
        a = self.a
        b = self.b
        rows = self.a.rows[self.from_a]
        group_ends = np.flatnonzero(
            a.borders[1:][self.from_a] == b.borders[1:][self.from_b]
        )
        return {
            "n_a": a.counts,
            "n_b": b.counts,
            "n_groups": self._per_text(rows[group_ends]),
            "n_links": self._per_text(rows),
            "groups": self._spell(
                self.from_a[group_ends], self.from_b[group_ends], id_strings
            ),
            "pairs": self._pairs(rows, len(id_strings) // len(_ID_DELIMITERS)),
        }

    def details(self) -> dict[str, pa.Array]:
        """Return each text's tokens and byte ranges for both sides, and the linked positions."""
        columns = {}
        positions = {}
        rows = self.a.rows[self.from_a]
        for name, side, token_indices in (
            ("a", self.a, self.from_a),
            ("b", self.b, self.from_b),
        ):
            token_offsets = lengths_to_offsets(side.counts)
            text_starts = side.borders[token_offsets[side.rows]]
            starts = side.borders[:-1] - text_starts
            ends = side.borders[1:] - text_starts
            columns[f"{name}_tokens"] = _build_struct_lists(
                side.counts, id=side.ids, start=starts, end=ends
            )
            positions[name] = token_indices - token_offsets[rows]
        return columns | {
            "links": _build_struct_lists(self._per_text(rows), **positions)
        }

    def _per_text(self, rows: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(rows, np.arange(len(self.a.counts) + 1)))

    def _spell(
        self, last_a: np.ndarray, last_b: np.ndarray, id_strings: pa.Array
    ) -> pa.Array:
        """Serialize the groups ending at the given token indices into one string per text."""
        sizes = np.column_stack(
            [np.diff(last, prepend=-1) for last in (last_a, last_b)]
        ).ravel()
        is_a = np.repeat(np.tile([True, False], len(last_a)), sizes)
        indices = np.empty(len(is_a), np.int32)
        indices[np.flatnonzero(is_a)], indices[np.flatnonzero(~is_a)] = (
            self.a.ids,
            self.b.ids,
        )
        indices *= len(_ID_DELIMITERS)
        counts = self.a.counts + self.b.counts
        side_ends = np.cumsum(sizes)
        for ends in (side_ends, side_ends[1::2], np.cumsum(counts[counts > 0])):
            indices[ends - 1] += 1
        return concat_groups(id_strings.take(indices), counts).cast(pa.string())

    def _pairs(self, rows: np.ndarray, vocab_size: int) -> pa.Array:
        bits = vocab_size.bit_length()
        keys = (rows << bits | self.a.ids[self.from_a]) << bits | self.b.ids[
            self.from_b
        ]
        keys.sort()
        run_starts, link_counts = find_runs(keys)
        keys, mask = keys[run_starts], (1 << bits) - 1
        counts = self._per_text(keys >> 2 * bits)
        return _build_struct_lists(
            counts, a_id=keys >> bits & mask, b_id=keys & mask, links=link_counts
        )


def align_tokens(
    docs: DataFrame | Corpus,
    a_path: str | None = None,
    b_path: str | None = None,
    details: bool = False,
) -> DataFrame:
    """Align byte-level BPE tokens (A) with SentencePiece tokens (B) for each document.

    Both tokenizers encode the text with a leading space and treat special-token strings as plain
    text. Each row has ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, the ``groups`` of
    ids serialized like ``1,2|3;4|5,6``, and the distinct linked id ``pairs``, each with its number
    of ``links``. With ``details``, it also has ``a_tokens`` and ``b_tokens`` with their byte
    ranges, and all ``links`` as indices into those arrays.

    A text that is null, empty or does not round-trip through both tokenizers has no tokens. Texts
    are never truncated. Null and duplicate ids are handled as in ``Corpus.of``, other columns are
    ignored, and empty input produces empty output.
    """
    texts_df = Corpus.of(docs).texts
    broadcast_args = texts_df.sparkSession.sparkContext.broadcast(
        load_tokenizer_args(a_path, b_path)
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = id_strings = None
        for block in blocks_of(batches, size=_BLOCK_BYTES):
            if tokenizers is None:
                tokenizers = TokenizerPair(**broadcast_args.value)
                id_strings = _build_id_strings(tokenizers.id_count)
            alignment = Alignment.of(*tokenizers.encode(block["text"]))
            detail_columns = alignment.details() if details else {}
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    **alignment.summary(id_strings),
                    **detail_columns,
                }
            )

    return texts_df.mapInArrow(
        align_partition,
        f"{_ALIGNMENT_SCHEMA}, {_DETAILS_SCHEMA}" if details else _ALIGNMENT_SCHEMA,
    )


def _build_id_strings(vocab_size: int) -> pa.Array:
    """Build a lookup table of decimal strings, one per combination of token id and delimiter."""
    strings = [
        f"{token_id}{sep}" for token_id in range(vocab_size) for sep in _ID_DELIMITERS
    ]
    return pa.array(strings, pa.large_string())


def _build_struct_lists(counts: np.ndarray, **fields: np.ndarray) -> pa.Array:
    columns = [values.astype(np.int32) for values in fields.values()]
    return build_list_column(counts, pa.StructArray.from_arrays(columns, list(fields)))
