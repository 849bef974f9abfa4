"""An exact Jaccard self-join of word shingles by prefix filtering (PPJoin+; Xiao et al., 2008).

Shingles are ordered by ascending document frequency. Two sets that meet the similarity threshold
must share a shingle among the first few of each, their *prefixes*, so only prefixes are joined.
The length and positional filters are applied in the join, the suffix filter follows, and each
remaining pair is verified once. Documents with identical sets are deduplicated before the join.

Shingles are compared by fingerprints of 40 bits or more. Only a collision within one pair of
documents could change a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from pageloom.llm.corpus import Corpus, map_blocks
from pageloom.llm.groups import least_reachable, with_component_id
from pageloom.llm.kernels.arrays import (
    chain,
    build_list_column,
    mix64,
    lengths_to_offsets,
    expand_ranges,
    rolling_reduce,
    find_runs,
    stable_argsort,
)
from pageloom.llm.kernels.sets import (
    SortedSets,
    overlap_upper_bounds,
    intersection_sizes,
)
from pageloom.llm.kernels.text import TextBatch, build_binary_column
from pageloom.llm.packets import Records, take
from pageloom.llm.shared_keys import KeyOccurrences, find_shared_keys
from pageloom.llm.workspace import settle, workspace
from pageloom.operators.graphs import connected_components
from pageloom.operators.joins import skew_join

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Number of times the suffix filter recursively splits a pair of sets before exact verification.
_SUFFIX_FILTER_DEPTH = 2


def find_similar_pairs(
    docs: DataFrame | Corpus,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    The first DataFrame has ``left_id`` < ``right_id`` and their ``similarity``. The second maps
    each ``doc_id`` to its ``n_shingles`` and ``set_id``, the smallest document ID with the same
    set, which represents it in the first. Matching follows ``cluster_similar_documents``, which is
    far cheaper when large clusters of near-duplicates produce many pairs.
    """
    index = _PrefixIndex.build(Corpus.of(docs), shingle_words, threshold)
    pairs = index.candidates(
        index.entries, index.entries, col("doc_id") < col("other_doc_id")
    )
    return index.verify(pairs).filter("similarity IS NOT NULL"), index.members


def cluster_similar_documents(
    docs: DataFrame | Corpus,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its cluster's smallest ID.

    Clusters are connected components of matching documents. Two documents match when the Jaccard
    similarity of their shingle sets is at least ``threshold``. Text is split into words on ASCII
    whitespace, with A-Z lowercased. A text shorter than one shingle yields a single shingle of all
    its words; a null or blank text has no shingles and matches nothing. Texts are never truncated.
    Null and duplicate IDs are handled by ``Corpus.of``, other columns are ignored, and empty input
    gives an empty result.

    A cluster of near-duplicates is never expanded into all its pairs. The documents that share a
    prefix shingle are first compared with one *leader*, which connects nearly all of a cluster. The
    full join then runs only across different components, so no match that affects the result is
    missed.
    """
    corpus = Corpus.of(docs)
    with workspace(corpus.rows.sparkSession) as keep:
        index = _PrefixIndex.build(corpus, shingle_words, threshold)
        is_different_doc = col("doc_id") != col("other_doc_id")
        leader_pairs = index.verify(
            index.candidates(
                index.entries, _select_token_leaders(index.entries), is_different_doc
            )
        )

        initial_components = settle(
            connected_components(
                _select_matched_pairs(leader_pairs).toDF("source", "target")
            )
        )
        entries = settle(with_component_id(index.entries, "doc_id", initial_components))
        leader_components = _select_token_leaders(entries).selectExpr(
            "token", "component_id AS leading"
        )
        entries = skew_join(entries, leader_components, "token").withColumn(
            "outside", col("component_id") != col("leading")
        )
        is_cross_component = expr(
            "component_id != other_component_id AND (NOT other_outside OR doc_id < other_doc_id)"
        )
        remaining_candidates = index.candidates(
            entries.filter("outside"), entries, is_cross_component
        )
        remaining_pairs = index.verify(
            remaining_candidates.join(
                leader_pairs, ["left_id", "right_id"], "left_anti"
            )
        )

        components = least_reachable(
            _select_matched_pairs(leader_pairs.union(remaining_pairs))
        )
        clusters = with_component_id(index.members, "set_id", components)
        return keep(clusters.select("doc_id", "n_shingles", "component_id"))


def _select_matched_pairs(verified_pairs: DataFrame) -> DataFrame:
    return verified_pairs.filter("similarity IS NOT NULL").select("left_id", "right_id")


def _select_token_leaders(entries: DataFrame) -> DataFrame:
    """Select the entry with the lowest relative position for each token.

    Its document has the smallest fraction of rarer shingles, so it is closest to the original.
    """
    value_columns = [name for name in entries.columns if name != "token"]
    leader = F.min(struct(col("position") / col("size"), *value_columns)).alias("best")
    return (
        entries.groupBy("token")
        .agg(leader)
        .select("token", *(f"best.{name}" for name in value_columns))
    )


@dataclass(frozen=True)
class _PrefixIndex:
    """Materialized tables for one join. A *token* is a shingle's sort key, ordered rarest first.

    ``sets`` has the ``size`` and the sorted ``tokens`` of each document that could have a match.
    Tokens unique to one document sort first and match nothing, so they are counted but not
    stored. ``entries`` has one row per ``token`` in the prefix of a distinct set, with its
    ``position``.
    """

    threshold: Fraction
    members: DataFrame
    sets: DataFrame
    entries: DataFrame

    @classmethod
    def build(
        cls, corpus: Corpus, shingle_words: int, threshold: float
    ) -> _PrefixIndex:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and the threshold must be in (0, 1]"
            )
        threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
        members = _deduplicate_shingle_sets(corpus, shingle_words)
        sets = settle(
            find_shared_keys(
                corpus.texts,
                lambda block: _extract_shingles(block, shingle_words),
                lambda records: _sort_shingles_by_frequency(records, threshold_ratio),
                "doc_id bigint, size bigint, unshared bigint, tokens binary, prefix array<bigint>",
                corpus.likely_words,
            )
        )
        entries = (
            sets.join(members.filter("doc_id = set_id"), "doc_id", "left_semi")
            .selectExpr(
                "doc_id", "size", "unshared", "posexplode(prefix) AS (place, token)"
            )
            .selectExpr("token", "doc_id", "size", "unshared + place AS position")
        )
        return cls(threshold_ratio, members, sets, settle(entries))

    def candidates(
        self, entries: DataFrame, other_entries: DataFrame, condition: Column
    ) -> DataFrame:
        """Return the distinct pairs that share a token and pass the length and positional filters.

        The positional filter assumes the joined token is the first one the pair shares. That holds
        for one of the pair's rows, which is sufficient.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        column_mapping = {
            name: f"other_{name}" for name in other_entries.columns if name != "token"
        }
        return (
            skew_join(
                entries, other_entries.withColumnsRenamed(column_mapping), "token"
            )
            .filter(condition)
            .filter(
                f"{denominator} * least(size, other_size) >= {numerator} * greatest(size, other_size)"
            )
            .filter(
                f"{numerator + denominator} * least(size - position, other_size - other_position)"
                f" >= {numerator} * (size + other_size)"
            )
            .selectExpr(
                "least(doc_id, other_doc_id) AS left_id",
                "greatest(doc_id, other_doc_id) AS right_id",
            )
            .distinct()
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return each pair with its ``similarity``, which is null below the threshold."""
        threshold = self.threshold
        sets = self.sets.select("doc_id", "size", "tokens")
        for side in ("right", "left"):
            side_sets = sets.toDF(f"{side}_id", f"{side}_size", f"{side}_tokens")
            pairs = skew_join(pairs, side_sets.hint("merge"), f"{side}_id")
        schema = "left_id bigint, right_id bigint, similarity double"
        return settle(
            map_blocks(
                pairs,
                lambda block: _verify_candidates(block, threshold),
                schema,
                "left_tokens",
            )
        )


def _extract_shingles(block: pa.RecordBatch, shingle_words: int) -> KeyOccurrences:
    """Return the distinct shingles of each text, tagged with the size of its shingle set."""
    words = TextBatch.of(block["text"]).lower().words()
    counts = words.counts
    # Zero-pad texts that are shorter than one shingle.
    offsets = lengths_to_offsets(
        np.where(counts > 0, np.maximum(counts, shingle_words), 0)
    )
    hashes = np.zeros(offsets[-1], np.uint64)
    hashes[expand_ranges(offsets[:-1], counts)] = words.hashes()
    counts = np.maximum(np.diff(offsets) - shingle_words + 1, 0)
    keys = rolling_reduce(hashes, shingle_words)[expand_ranges(offsets[:-1], counts)]
    rows = np.repeat(np.arange(len(block)), counts)

    order = stable_argsort(keys)
    is_first = np.zeros(len(keys), bool)
    is_first[order[find_runs(keys[order], rows[order])[0]]] = True
    keys, rows = keys[is_first], rows[is_first]
    sizes = np.bincount(rows, minlength=len(block))
    return KeyOccurrences(keys, rows, expand_ranges(0, sizes), tag=sizes[rows])


def _deduplicate_shingle_sets(corpus: Corpus, shingle_words: int) -> DataFrame:
    """Map each ``doc_id`` to ``n_shingles`` and ``set_id``, the smallest ID with the same set."""

    def compute_digests(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingles = _extract_shingles(block, shingle_words)
        sizes = np.bincount(shingles.row, minlength=len(block))
        columns = {"doc_id": block["doc_id"], "n_shingles": sizes}
        for name, keys in (("high", shingles.key), ("low", mix64(shingles.key))):
            columns[name] = np.diff(
                lengths_to_offsets(keys.view(np.int64))[lengths_to_offsets(sizes)]
            )
        yield pa.record_batch(columns)

    schema = "doc_id bigint, n_shingles bigint, high bigint, low bigint"
    digests = settle(map_blocks(corpus.texts, compute_digests, schema))
    representatives = (
        digests.filter("n_shingles > 0")
        .groupBy("high", "low")
        .agg(F.min("doc_id").alias("first"))
    )
    members = skew_join(digests, representatives, ["high", "low"], "left")
    return settle(
        members.selectExpr("doc_id", "n_shingles", "coalesce(first, doc_id) AS set_id")
    )


def _sort_shingles_by_frequency(records: Records, threshold: Fraction) -> pa.Table:
    """Sort each document's shared shingles rarest first, dropping those with too few to match."""
    doc_starts, shared_counts = find_runs(records["doc_id"])
    sizes = records["tag"][doc_starts].astype(np.int64)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    can_match = shared_counts >= min_overlap
    doc_ids = records["doc_id"][doc_starts[can_match]]
    shared_counts = shared_counts[can_match]
    prefix_lengths = shared_counts - min_overlap[can_match] + 1
    records = take(records, expand_ranges(doc_starts[can_match], shared_counts))

    # The top byte is the frequency bucket, 4 * log2(document count); the rest identifies a shingle.
    frequency_buckets = (4 * np.log2(records["count"])).astype(np.uint64)
    tokens = (
        frequency_buckets << 55
        | chain(mix64(records["first_id"]), mix64(records["first_position"])) >> 9
    )
    order = stable_argsort(tokens)
    order = order[
        stable_argsort(np.repeat(np.arange(len(shared_counts)), shared_counts)[order])
    ]
    tokens = tokens[order].astype("<i8")
    prefixes = tokens[
        expand_ranges(lengths_to_offsets(shared_counts)[:-1], prefix_lengths)
    ]
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes[can_match],
            "unshared": sizes[can_match] - shared_counts,
            "tokens": build_binary_column(tokens, 8 * shared_counts),
            "prefix": build_list_column(prefix_lengths, prefixes),
        }
    )


def _verify_candidates(
    pairs: pa.RecordBatch, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Apply the suffix filter to a block of pairs and compute the similarity of those that pass."""
    numerator, denominator = threshold.as_integer_ratio()
    left = SortedSets.of(pairs["left_tokens"])
    right = SortedSets.of(pairs["right_tokens"])
    total_size = pairs["left_size"].to_numpy() + pairs["right_size"].to_numpy()
    min_overlap = -(-numerator * total_size // (numerator + denominator))
    passed = np.flatnonzero(
        overlap_upper_bounds(left, right, _SUFFIX_FILTER_DEPTH) >= min_overlap
    )
    overlap = np.zeros(len(pairs), np.int64)
    overlap[passed] = intersection_sizes(left.take(passed), right.take(passed))
    scores = pa.array(overlap / (total_size - overlap), mask=overlap < min_overlap)
    yield pairs.select(["left_id", "right_id"]).append_column("similarity", scores)
