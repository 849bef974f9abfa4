"""Select documents similar to a target dataset by importance resampling (Xie et al., 2023).

Word n-grams are hashed into buckets. Each bucket has a *log ratio* of its smoothed frequencies in
the target and in the corpus, in integer thousandths, and a document's *weight* is the sum of the
log ratios of its features. Weights are exact integers, computed from bit planes of the counts and
log ratios. Adding Gumbel noise and keeping the top scores then samples without replacement, in
proportion to the likelihood ratios.

The texts are scanned twice and never shuffled. Only one count per bucket is sent to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    floor,
    lit,
    log,
    sha2,
    struct,
    substring,
)

from pageloom.llm.corpus import Corpus, map_blocks
from pageloom.llm.kernels.arrays import expand_ranges
from pageloom.llm.kernels.bitplanes import WORD_BITS, SignedBitPlanes
from pageloom.llm.kernels.checksums import ngram_checksums
from pageloom.llm.kernels.text import NOT_ALPHANUMERIC, TextBatch, WordSpans, blocks_of
from pageloom.llm.workspace import settle, workspace
from pageloom.operators.ordered import (
    sum_before,
    with_range_bucket,
    with_running_aggregates,
)

# Log ratios, weights and scores are logarithms multiplied by this factor.
FIXED_POINT_SCALE = 1000

# Limit on the number of bucket counts held in a dense array at a time.
_DENSE_COUNT_LIMIT = 1 << 18


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Text features: n-grams of up to ``longest`` words, hashed into ``buckets`` with CRC-32.

    A to Z are lowercased, and every non-alphanumeric ASCII character is a word separator.
    """

    buckets: int = 10_000
    longest: int = 3

    @property
    def width(self) -> int:
        """Bit plane width: the buckets, then a sentinel bucket and padding with zero weight."""
        return (self.buckets // WORD_BITS + 1) * WORD_BITS

    def of(self, column: pa.Array) -> tuple[WordSpans, np.ndarray]:
        """Return the words and the bucket of each n-gram starting at each word.

        N-grams that run past the end of their text are assigned to the sentinel bucket.
        """
        words = TextBatch.of(column).lower().words(NOT_ALPHANUMERIC)
        bucket_ids = ngram_checksums(words, self.longest) % np.uint32(self.buckets)
        for extra_words in range(1, self.longest):
            overrun = np.minimum(words.counts, extra_words)
            bucket_ids[
                extra_words, expand_ranges(words.offsets[1:] - overrun, overrun)
            ] = self.buckets
        return words, bucket_ids

    def totals(self, texts: DataFrame) -> np.ndarray:
        """Return the feature count of each bucket, summed over all rows."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.width, np.int64)
            for block in blocks_of(batches):
                counts += np.bincount(
                    self.of(block["text"])[1].ravel(), minlength=self.width
                )
            nonempty_buckets = np.flatnonzero(counts[: self.buckets])
            yield pa.record_batch(
                {"bucket": nonempty_buckets, "uses": counts[nonempty_buckets]}
            )

        partial_counts = texts.selectExpr("string(text) AS text").mapInArrow(
            count_partition, "bucket bigint, uses bigint"
        )
        bucket_counts = settle(
            partial_counts.groupBy("bucket").agg(F.sum("uses").alias("uses"))
        ).toArrow()
        totals = np.zeros(self.buckets, np.int64)
        totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["uses"].to_numpy()
        return totals


def bucket_log_ratios(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's add-one smoothed log(target / source) in thousandths, rounded down."""
    source_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (source, target)
    )
    ratios = (target + 1.0) * source_total / ((source + 1.0) * target_total)
    return np.array(
        [math.floor(FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios], np.int64
    )


def compute_importance_weights(
    docs: DataFrame | Corpus,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Return ``n_words``, ``n_features`` and the ``weight`` for ``target`` per ``doc_id``."""
    texts = Corpus.of(docs).texts
    log_ratios = bucket_log_ratios(features.totals(texts), features.totals(target))
    planes = SignedBitPlanes.of(
        np.pad(log_ratios, (0, features.width - features.buckets))
    )
    batch_size = max(1, _DENSE_COUNT_LIMIT // features.width)

    def compute_block_weights(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words, bucket_ids = features.of(block["text"])
        n_words, weights = words.counts, []
        for start in range(0, len(block), batch_size):
            doc_lengths = n_words[start : start + batch_size]
            indices = bucket_ids[
                :, words.offsets[start] : words.offsets[start + len(doc_lengths)]
            ]
            indices = indices + np.repeat(
                np.arange(len(doc_lengths)) * features.width, doc_lengths
            )
            counts = np.bincount(
                indices.ravel(), minlength=len(doc_lengths) * features.width
            )
            weights.append(planes.dot(counts.reshape(len(doc_lengths), -1)))
        n_features = sum(
            np.maximum(n_words - extra_words, 0)
            for extra_words in range(features.longest)
        )
        yield pa.record_batch(
            [block["doc_id"], n_words, n_features, np.concatenate(weights)],
            ["doc_id", "n_words", "n_features", "weight"],
        )

    schema = "doc_id bigint, n_words bigint, n_features bigint, weight bigint"
    return map_blocks(texts, compute_block_weights, schema)


def sample_documents(
    docs: DataFrame | Corpus,
    target: DataFrame,
    percent: float = 5,
    least_words: int = 20,
    seed: int = 42,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Return ``compute_importance_weights`` plus a noisy ``score`` and, if sampled, a ``rank``.

    Samples ``percent`` of the documents with at least ``least_words`` words, rounded down, with
    ties broken by the smaller id. A null or empty text has no features and a weight of 0, and long
    texts are never truncated. Every row of ``target`` is counted, including duplicates; an empty
    ``target`` gives a uniform target distribution. Null and duplicate ids are handled as in
    ``Corpus.of``, other columns are ignored, and empty ``docs`` give an empty result.
    """
    if not 0 <= percent <= 100:
        raise ValueError("the share to draw must be from 0 to 100 percent")
    with workspace(target.sparkSession) as persist:
        weights_df = compute_importance_weights(docs, target, features)
        scored_df = settle(
            weights_df.withColumn("score", col("weight") + gumbel_noise(seed))
        )
        return persist(
            rank_top_percent(scored_df, col("n_words") >= least_words, percent)
        )


def resample(docs: DataFrame, target: DataFrame, **kwargs) -> DataFrame:
    """Return the documents selected by ``sample_documents``, with all their columns."""
    corpus = Corpus.of(docs)
    return corpus.without(
        sample_documents(corpus, target, **kwargs).filter("rank IS NULL")
    )


def gumbel_noise(seed: int) -> Column:
    """Return Gumbel noise in thousandths.

    The noise depends only on the seed and ``doc_id``, so task retries are deterministic.
    """
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-FIXED_POINT_SCALE * log(-log(uniform)))


def rank_top_percent(
    scored_df: DataFrame, is_eligible: Column, percent: float
) -> DataFrame:
    """Add a ``rank`` to the top ``percent`` of eligible rows, by highest ``score`` then ``doc_id``.

    Rows are numbered within range buckets of that order, so no task sorts more than one range.
    """
    sample_size = int(percent * scored_df.filter(is_eligible).count() // 100)
    sort_key = struct(
        (~is_eligible).alias("last"), (-col("score")).alias("loss"), "doc_id"
    )
    bucketed_df = with_range_bucket(
        scored_df.withColumn("_place", sort_key), [], "_place"
    )
    numbered_df = with_running_aggregates(
        bucketed_df, [], "_place", col("_range"), ahead=sum_before(lit(1))
    )
    return numbered_df.selectExpr(
        *scored_df.columns, f"if(ahead < {sample_size}, ahead + 1, NULL) AS rank"
    )
