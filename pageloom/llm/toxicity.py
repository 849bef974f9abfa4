"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams.

Features are binary rather than counts, so an insult is not diluted by the length of the
surrounding text. Training uses all labelled texts: they are hash-partitioned into shards of bounded
size, each shard is fitted with FTRL-proximal, and the weights are averaged. L1 regularization keeps
the model small enough to broadcast, so scoring is a single pass with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from pageloom.functions.expressions import quote
from pageloom.llm.corpus import map_blocks
from pageloom.llm.kernels.arrays import (
    chain,
    mix64,
    lengths_to_offsets,
    find_runs,
    stable_argsort,
)
from pageloom.llm.kernels.ftrl import Ftrl, logistic
from pageloom.llm.kernels.text import NOT_ALPHANUMERIC, TextBatch, blocks_of
from pageloom.llm.workspace import settle

# Word offsets for each feature type: unigrams, bigrams, trigrams and skip-grams.
NGRAM_PATTERNS = ((0,), (0, 1), (0, 1, 2), (0, 2), (0, 3))
# Enough hash bits that even a very long text is unlikely to collide with a model feature.
FEATURE_BITS = 40

# Latin-1 and general punctuation, treated as word separators like ASCII punctuation.
_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]"
_ROW_BITS = 64 - FEATURE_BITS
_ROW_MASK = (1 << _ROW_BITS) - 1
_PREFILTER_MASK = (1 << 22) - 1
_BIAS_FEATURE = -1
# Weights are fixed-point integers so that their mean does not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000
# Per-row overhead added to the text size when sizing shards.
_ROW_BYTES = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Each epoch increases a feature's L1 penalty by ``l1`` plus ``l1_spread`` times the square root
    of its document frequency, since noise alone moves a common word's gradient sum that much.
    Multi-word features have the value ``phrase_value``, which favours an equally predictive
    unigram. ``toxic_weight`` is the class weight of toxic examples. Only the ``most_weights``
    largest weights are kept, at 16 bytes each, which bounds the size collected and broadcast.
    """

    alpha: float = 4.0
    l1: float = 0.3
    l1_spread: float = 0.3
    epochs: int = 4
    phrase_value: float = 0.4
    toxic_weight: float = 3.0
    shard_bytes: int = 16 << 20
    most_weights: int = 1 << 19
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic model: ``features`` hashes in ascending order and their ``weights``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        margins = np.full(len(column), self.bias)
        for rows, features in extract_hashed_features(column):
            candidates = np.flatnonzero(self._sieve[features & _PREFILTER_MASK])
            rows = rows[candidates]
            features = features[candidates]
            indices = np.searchsorted(self.features, features)
            in_model = self.features.take(indices, mode="clip") == features
            hits = np.unique(indices[in_model] << _ROW_BITS | rows[in_model])
            margins += np.bincount(
                hits & _ROW_MASK, self.weights[hits >> _ROW_BITS], len(column)
            )
        return logistic(margins)

    @cached_property
    def _sieve(self) -> np.ndarray:
        """A prefilter on the low bits of the feature hashes that avoids most binary searches."""
        prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
        prefilter[self.features & _PREFILTER_MASK] = True
        return prefilter


def extract_hashed_features(
    column: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of all occurrences of each of the ``NGRAM_PATTERNS``."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(column), _PUNCTUATION, " ")
    words = TextBatch.of(normalized).words(NOT_ALPHANUMERIC)
    hashes = words.hashes()
    for pattern_index, pattern in enumerate(NGRAM_PATTERNS):
        rows, positions = words.windows(pattern[-1] + 1)
        window_starts = words.offsets[rows] + positions
        ngram_hashes = reduce(
            chain, (hashes[window_starts + offset] for offset in pattern)
        )
        yield rows, (mix64(ngram_hashes + np.uint64(pattern_index)) >> _ROW_BITS).view(
            np.int64
        )


def train_toxicity_model(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the ``text`` column and the 0/1 label ``toxic``.

    Rows with a null label are skipped, and null text is treated as empty. Duplicate texts become
    one example with their mean label. The model is independent of row order and partitioning, and
    other columns are ignored. With no examples, the model scores every text 0.
    """
    labelled = examples.filter("toxic IS NOT NULL").selectExpr(
        "make_valid_utf8(coalesce(string(text), '')) AS text", "double(toxic) AS toxic"
    )
    deduplicated = settle(labelled.groupBy("text").agg(avg("toxic").alias("toxic")))
    (total_bytes,) = deduplicated.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()
    if not total_bytes:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -math.inf)

    num_shards = math.ceil(total_bytes / config.shard_bytes)
    sharded = deduplicated.withColumn(
        "shard", pmod(xxhash64("text"), lit(num_shards)).cast("int")
    )
    shard_weights = settle(
        sharded.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _fit_shard(shard, config), "feature bigint, weight bigint"
        )
    )
    weight_sums = shard_weights.groupBy("feature").agg(
        F.sum("weight").alias("sum"), count("*").alias("shards")
    )
    ranked = weight_sums.orderBy(
        col("feature") != _BIAS_FEATURE, F.abs("sum").desc(), "feature"
    )
    top_features = ranked.limit(config.most_weights + 1).toArrow().sort_by("feature")
    # Every non-empty shard emits a bias, so the bias row's count is the number of fitted shards.
    weights = top_features["sum"].to_numpy() / (
        _FIXED_POINT_SCALE * top_features["shards"][0].as_py()
    )
    return ToxicityModel(
        top_features["feature"].to_numpy()[1:], weights[1:], weights[0]
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``carry`` columns, ``score`` and ``predicted`` label (1 if toxic, else 0).

    Only ``text`` is scored, and it is never truncated. Text that is null or has no words is scored
    by the bias alone. A score equal to the threshold counts as toxic. ``carry`` columns named
    ``score`` or ``predicted`` are replaced. Duplicate rows and null ids are preserved, and empty
    input produces an empty result.
    """
    carry = [name for name in carry if name.lower() not in ("score", "predicted")]
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights, model.bias)
    )
    aliases = [f"carried_{index}" for index in range(len(carry))]
    text = make_valid_utf8(col("text").cast("string"))
    input_df = docs.select(*map(quote, carry), text).toDF(*aliases, "text")

    def score_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        scores = ToxicityModel(*broadcast_model.value).scores(block["text"])
        yield block.append_column("score", pa.array(scores)).drop_columns("text")

    schema = input_df.withColumn("score", lit(0.0)).drop("text").schema
    scored = map_blocks(input_df, score_block, schema).toDF(*carry, "score")
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _fit_shard(shard: pa.Table, config: TrainingConfig) -> pa.Table:
    """Fit a model on one shard and return its bias and non-zero weights."""
    shard = shard.sort_by("text")
    labels = shard["toxic"].to_numpy()
    features, doc_freqs, is_unigram, rows = _extract_shared_features(shard)
    row_order = stable_argsort(rows)
    feature_indices = np.repeat(np.arange(len(features), dtype=np.int32), doc_freqs)[
        row_order
    ]
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(labels)))

    values = np.where(is_unigram, 1.0, config.phrase_value)
    penalty = np.where(
        features == _BIAS_FEATURE, 0, config.l1 + config.l1_spread * np.sqrt(doc_freqs)
    )
    optimizer = Ftrl(penalty, config.alpha)
    rng = np.random.default_rng(config.seed)
    for epoch in range(1, config.epochs + 1):
        optimizer.l1 = epoch * penalty
        for row in rng.permutation(len(labels)):
            active_indices = feature_indices[offsets[row] : offsets[row + 1]].astype(
                np.int64
            )
            sample_weight = 1 + (config.toxic_weight - 1) * labels[row]
            optimizer.learn(
                active_indices, values[active_indices], labels[row], sample_weight
            )

    weights = np.rint(optimizer.weights() * _FIXED_POINT_SCALE).astype(np.int64)
    keep_mask = (weights != 0) | (features == _BIAS_FEATURE)
    return pa.table({"feature": features[keep_mask], "weight": weights[keep_mask]})


def _extract_shared_features(shard: pa.Table) -> list[np.ndarray]:
    """Extract the bias and the features found in at least two texts, as only those can generalise.

    Returns the feature hashes, document frequencies, unigram flags and each feature's row indices.
    """
    keys_by_pattern = [[] for _ in NGRAM_PATTERNS]
    row_offset = 0
    for block in blocks_of(shard.to_batches()):
        for pattern_keys, (rows, features) in zip(
            keys_by_pattern, extract_hashed_features(block["text"])
        ):
            pattern_keys.append(
                (features << _ROW_BITS | rows + row_offset).view(np.uint64)
            )
        row_offset += len(block)

    parts = [
        ([_BIAS_FEATURE], [len(shard)], [True], np.arange(len(shard), dtype=np.int32))
    ]
    for pattern in NGRAM_PATTERNS:
        pairs = np.sort(np.concatenate(keys_by_pattern.pop(0)))
        pairs = pairs[find_runs(pairs)[0]]
        run_starts, doc_freqs = find_runs(pairs >> _ROW_BITS)
        is_shared = doc_freqs > 1
        features = (pairs[run_starts[is_shared]] >> _ROW_BITS).view(np.int64)
        rows = (pairs[np.repeat(is_shared, doc_freqs)] & _ROW_MASK).astype(np.int32)
        parts.append(
            (
                features,
                doc_freqs[is_shared],
                np.full(len(features), len(pattern) == 1),
                rows,
            )
        )
    return [np.concatenate(column) for column in zip(*parts)]
