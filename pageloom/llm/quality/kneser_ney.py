"""Sharded training and scoring for interpolated modified Kneser-Ney (Chen and Goodman, 1998).

N-grams are counted as one column per token, last token first, and looked up by a 64-bit hash. The
model stores two *weights* per n-gram: the log of its ``back_off`` mass as a context, and the log of
its ``lift``, the ratio of its probability to the backoff estimate. A text's log-probability is then
the sum of the weights of its n-grams of all orders, which takes one shuffle to the weights and one
back to the documents. Unigrams are looked up the same way and back off to their word shape. Records
are shuffled in binary packets.

In most contexts every following token was seen exactly once, so they share the same backoff mass.
This *default* mass is stored with the lift of every n-gram that can act as a context. Only the
remaining contexts need a separate row, which holds the difference from the default.

Counts and occurrences take several times the space of the source text, so a large corpus is counted
and scored in multiple passes, each of which frees its intermediate data. The number of passes is
capped, which keeps the work linear in the corpus size, and it does not affect the scores.

A model overestimates the likelihood of its own training text. Texts are therefore hashed into two
*folds* with one model each, and every document is scored by the model of the other fold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sized
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, percentile_approx

from pageloom.llm.corpus import Corpus, materialize_lookup, map_blocks, release_memory
from pageloom.llm.kernels.arrays import (
    mix64,
    lengths_to_offsets,
    find_runs,
    stable_argsort,
)
from pageloom.llm.kernels.text import blocks_of
from pageloom.llm.packets import (
    PACKET_SCHEMA,
    Records,
    ShuffleRouter,
    take,
    unpack_records,
)
from pageloom.llm.quality import levels
from pageloom.llm.quality.levels import (
    FOLD_AND_SHAPE_MASK,
    NUM_PARTS,
    UNIT,
    WEIGHT_DTYPE,
)
from pageloom.llm.quality.vocabulary import (
    END,
    SHAPE_BITS,
    SHAPE_MASK,
    START,
    encode,
    shape_probabilities,
    with_fold,
)
from pageloom.llm.workspace import (
    MaterializedTable,
    compute_shuffle_pass_count,
    settle,
    materialize_packets,
    compute_shard_count,
    workspace,
)
from pageloom.sources.scratch import scratch_path, scratch_scope

ORDER = 3
# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Target number of model n-grams, or n-gram occurrences, per shard.
_PARTITION_GRAMS = 1_000_000
_PARTITION_USES = 1_000_000
# Packing or scoring an occurrence takes about 200 bytes outside the JVM, where memory cannot spill,
# so each partition's occurrences are processed in this many bundles.
_BUNDLE_COUNT = 4
# Approximate size of one occurrence in a packet.
_BYTES_PER_OCCURRENCE = 8
# The pass count doubles until each pass covers at most this many bytes of text, or until every part
# of the model is looked up twice, for half of the documents each time.
_PASS_BYTES = 32 << 20
_MOST_PASSES = 2 * NUM_PARTS
# Text chunk size whose hashes fit in the CPU cache.
_PIECE_BYTES = 256 << 10

# Set in shape hashes to avoid collisions with the special tokens, which equal their own shape.
_SHAPE_FLAG = 1 << 62

_OCCURRENCE_DTYPE = np.dtype([("doc_id", "<i8"), ("gram", "<i8"), ("uses", "<i4")])
_SCORE_FIELDS = ("tokens", "word_weight", "weight")
_SCORE_SUM_DTYPE = np.dtype([(name, "<i8") for name in ("doc_id", *_SCORE_FIELDS)])


@dataclass(frozen=True)
class KneserNey:
    """Model weights, stored as ``packets`` by ``part`` and routed to their shards by ``relays``.

    Shard sizes assume that lookups are split into at least ``least_parts`` parts.
    """

    order: int
    packets: DataFrame
    relays: ShuffleRouter
    least_parts: int = 1

    @classmethod
    def train(
        cls, corpus: Corpus, trusted_df: DataFrame, order: int = ORDER
    ) -> KneserNey:
        """Train an unpruned model on all documents whose ``doc_id`` is in ``trusted_df``."""
        if not 2 <= order <= 4:
            raise ValueError("the order must be 2, 3 or 4")
        spark = corpus.rows.sparkSession
        parts = min(_count_passes(corpus), NUM_PARTS)
        output_dir = scratch_path(spark)
        ngrams_per_part = corpus.likely_words / parts
        # Every shard sends packets to every other shard, so cap the shard count for small inputs.
        max_shards = 8 + int(8 * ngrams_per_part / _PARTITION_GRAMS)
        router = ShuffleRouter.between(
            min(
                compute_shard_count(spark, ngrams_per_part, _PARTITION_GRAMS),
                max_shards,
            )
        )
        with scratch_scope(spark):
            texts = corpus.texts.join(
                materialize_lookup(trusted_df.select("doc_id")), "doc_id", "left_semi"
            )
            weights = _estimate_weights(
                _count_levels(texts, order, parts, router), router, output_dir
            )
        return cls(order, weights, router, parts)

    @property
    def weights(self) -> DataFrame:
        """The weights of the n-grams of each ``length``, as rows. Length 0 denotes word shapes."""

        def unpack_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                unpack_records(WEIGHT_DTYPE, block["payload"].to_pylist())
            )

        schema = "length int, gram bigint, lift int, back_off int"
        return map_blocks(self._weights_in(0, 1), unpack_block, schema, "payload")

    def score(self, corpus: Corpus) -> DataFrame:
        """Return ``n_words`` and per-token ``perplexity``, including ``END``, for each ``doc_id``.

        ``word_perplexity`` is the unigram perplexity, which ignores context.
        """
        spark = corpus.rows.sparkSession
        divisor_sql = f"{UNIT} / (sum(tokens) - 1)"
        n_occurrences = self.order * corpus.likely_words
        needs_multiple_passes = (
            compute_shuffle_pass_count(spark, n_occurrences, _PARTITION_USES) > 1
        )
        passes = max(
            _count_passes(corpus), self.least_parts, 2 if needs_multiple_passes else 1
        )
        parts = min(passes, NUM_PARTS)
        doc_router = ShuffleRouter.between(
            compute_shard_count(spark, n_occurrences / passes, _PARTITION_USES)
        )
        with workspace(spark) as persist:
            partial_sums = [
                settle(self._sum_weights(batch, part, parts, doc_router))
                for batch in _split_corpus(corpus, passes // parts)
                for part in range(parts)
            ]
            by_document = reduce(DataFrame.union, partial_sums).groupBy("doc_id")
            return persist(
                by_document.agg(
                    expr("sum(tokens) - 2 AS n_words"),
                    expr(f"exp(-sum(weight) / {divisor_sql}) AS perplexity"),
                    expr(f"exp(-sum(word_weight) / {divisor_sql}) AS word_perplexity"),
                )
            )

    def _weights_in(self, part: int, parts: int) -> DataFrame:
        part_packets = self.packets.filter(f"part % {parts} = {part}")
        return self.relays.carry(WEIGHT_DTYPE, part_packets.select("shard", "payload"))

    def _sum_weights(
        self, corpus: Corpus, part: int, parts: int, doc_router: ShuffleRouter
    ) -> DataFrame:
        """Sum, per ``doc_id``, the weights of the n-grams that hash to ``part``."""
        router = self.relays
        order = self.order
        bundle_size = _PARTITION_USES // _BUNDLE_COUNT

        def send_occurrences(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            occurrences = _count_block_ngrams(block, order, part, parts)
            sender = int(mix64(block["doc_id"].to_numpy()[:1])[0])
            yield router.send(
                _OCCURRENCE_DTYPE,
                sender,
                levels.assign_shards(occurrences["gram"], router),
                occurrences,
            )

        def sum_by_document(packets: pa.Table) -> pa.Table:
            return pa.table(
                _sum_by_key(
                    unpack_records(_SCORE_SUM_DTYPE, packets["payload"].to_pylist()),
                    "doc_id",
                )
            )

        occurrences_df = map_blocks(
            with_fold(corpus.texts), send_occurrences, PACKET_SCHEMA
        )
        weights_df = self._weights_in(part, parts).selectExpr("*", "false AS is_use")
        combined_df = weights_df.union(
            router.carry(_OCCURRENCE_DTYPE, occurrences_df).selectExpr(
                "*", "true AS is_use"
            )
        )
        sorted_df = combined_df.repartition("shard").sortWithinPartitions(
            "shard", "is_use"
        )
        sums_df = sorted_df.mapInArrow(
            lambda batches: _look_up(batches, doc_router, bundle_size), PACKET_SCHEMA
        )
        schema = ", ".join(f"{name} bigint" for name in _SCORE_SUM_DTYPE.names)
        return (
            doc_router.carry(_SCORE_SUM_DTYPE, sums_df)
            .groupBy("shard")
            .applyInArrow(sum_by_document, schema)
        )


def count_document_ngrams(
    corpus: Corpus, order: int, part: int = 0, parts: int = 1
) -> DataFrame:
    """Count the occurrences (``uses``) of each distinct shape and n-gram per ``doc_id``.

    Hashes are tagged with the other fold. The rows match the records that scoring shuffles to the
    weights in packets.
    """

    def count_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(_count_block_ngrams(block, order, part, parts))

    return map_blocks(
        with_fold(corpus.texts), count_block, "doc_id bigint, gram bigint, uses bigint"
    )


def compute_perplexities(
    corpus: Corpus, trusted_df: DataFrame, order: int = ORDER
) -> DataFrame:
    """Run ``KneserNey.score`` on a corpus using models trained on its own trusted documents.

    The folds are processed sequentially so that only one model is on disk at a time.
    """
    folds = (with_fold(corpus.texts).filter(f"fold = {fold}") for fold in (0, 1))
    even, odd = (
        Corpus(fold_df, corpus.n_docs // 2, corpus.n_bytes // 2) for fold_df in folds
    )
    scores = []
    for train_fold, score_fold in ((even, odd), (odd, even)):
        with workspace(corpus.rows.sparkSession) as persist:
            scores.append(
                persist(
                    KneserNey.train(train_fold, trusted_df, order).score(score_fold)
                )
            )
    return reduce(DataFrame.union, scores)


def modified_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams seen 1 to 4 times."""
    if not (n1 and n2 and n3):
        return FALLBACK_DISCOUNTS
    scale = n1 / (n1 + 2 * n2)
    discounts = (
        1 - 2 * scale * n2 / n1,
        2 - 3 * scale * n3 / n2,
        3 - 4 * scale * n4 / n3,
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _count_passes(corpus: Corpus) -> int:
    passes = 1
    while passes < _MOST_PASSES and corpus.n_bytes > passes * _PASS_BYTES:
        passes *= 2
    return passes


def _split_corpus(corpus: Corpus, count: int) -> Iterator[Corpus]:
    """Split the corpus into roughly equal ``doc_id`` ranges, so that scans can skip other ranges."""
    remaining_df = corpus.texts
    quantiles = [batch / count for batch in range(1, count)]
    sizes = corpus.n_docs // count, corpus.n_bytes // count
    boundaries = (
        remaining_df.agg(percentile_approx("doc_id", quantiles)).first()[0]
        if quantiles
        else None
    )
    for boundary in boundaries or []:
        yield Corpus(remaining_df.filter(col("doc_id") <= boundary), *sizes)
        remaining_df = remaining_df.filter(col("doc_id") > boundary)
    yield Corpus(remaining_df, *sizes)


def _tokenize_with_folds(
    texts: pa.Array, folds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fold-tagged tokens of all texts and the token count of each text."""
    tokens, counts = encode(texts)
    tokens |= np.repeat(folds.astype(np.uint8) << SHAPE_BITS, counts)
    return tokens, counts


def _lag(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Lag the values by one position within each text, padding with the value at ``START``."""
    lagged = np.roll(values, 1)
    starts = lengths_to_offsets(counts)[:-1]
    lagged[starts] = values[starts]
    return lagged


def _iter_ngram_hashes(
    tokens: np.ndarray, counts: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield each token's shape hash, then the hash of the n-gram ending there for each length."""
    yield tokens & FOLD_AND_SHAPE_MASK | _SHAPE_FLAG
    yield (hashes := tokens)
    for _ in range(1, order):
        yield (hashes := levels.hash_ngrams([tokens, _lag(hashes, counts)]))


def _count_block_ngrams(
    block: pa.RecordBatch, order: int, part: int, parts: int
) -> Records:
    def iter_part_hashes(
        chunk: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        tokens, counts = _tokenize_with_folds(
            chunk["text"], 1 - chunk["fold"].to_numpy()
        )
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), counts)
        for hashes in _iter_ngram_hashes(tokens, counts, order):
            indices = np.flatnonzero(levels.assign_parts(hashes, parts) == part)
            yield doc_ids[indices], hashes[indices]

    chunk_hashes = [
        list(iter_part_hashes(chunk)) for chunk in blocks_of([block], size=_PIECE_BYTES)
    ]
    counts_by_length = []
    for same_length_hashes in zip(*chunk_hashes):
        doc_ids, ngrams = map(np.concatenate, zip(*same_length_hashes))
        sort_order = stable_argsort(mix64(ngrams))
        doc_ids, ngrams = doc_ids[sort_order], ngrams[sort_order]
        run_starts, run_lengths = find_runs(ngrams, doc_ids)
        counts_by_length.append(
            (doc_ids[run_starts], ngrams[run_starts].view(np.int64), run_lengths)
        )
    return dict(
        zip(_OCCURRENCE_DTYPE.names, map(np.concatenate, zip(*counts_by_length)))
    )


def _shuffle_highest_order_ngrams(
    texts: DataFrame, order: int, parts: int, router: ShuffleRouter
) -> list[MaterializedTable]:
    """Return the packets of the highest-order n-grams, one table per part."""

    def emit_ngrams(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens, counts = _tokenize_with_folds(block["text"], block["fold"].to_numpy())
        token_columns = [tokens]
        for _ in range(1, order):
            token_columns.append(_lag(token_columns[-1], counts))
        part_ids = levels.assign_parts(token_columns[1], parts)
        is_predicted = tokens & SHAPE_MASK != START
        sender = int(mix64(block["doc_id"].to_numpy()[:1])[0])
        for part in range(parts):
            if len(indices := np.flatnonzero(is_predicted & (part_ids == part))):
                packets, _ = levels.send_ngrams(
                    router, sender, [column[indices] for column in token_columns]
                )
                yield packets.append_column("part", pa.repeat(part, len(packets)))

    packets_df = map_blocks(
        with_fold(texts), emit_ngrams, f"{PACKET_SCHEMA}, part bigint"
    )
    return (
        materialize_packets(packets_df, "part", parts)
        if parts > 1
        else [MaterializedTable(packets_df)]
    )


def _count_levels(
    texts: DataFrame, order: int, parts: int, router: ShuffleRouter
) -> dict[int, list[MaterializedTable]]:
    """Return the n-gram counts by length, one table per part. Unigrams share a single table."""
    counts_by_length = {length: [] for length in range(order, 1, -1)}
    unigram_packets = []
    for part, packets in enumerate(
        _shuffle_highest_order_ngrams(texts, order, parts, router)
    ):
        # Lower orders use continuation counts: the number of distinct tokens preceding an n-gram.
        for length, part_tables in counts_by_length.items():
            level, packets = levels.count_level(
                packets, length, length == order, router, part
            )
            part_tables.append(level)
        unigram_packets.append(packets)
    level, _ = levels.count_level(
        MaterializedTable.union(unigram_packets), 1, False, router
    )
    return counts_by_length | {1: [level]}


def _estimate_weights(
    counts_by_length: dict[int, list[MaterializedTable]],
    router: ShuffleRouter,
    output_dir: str,
) -> DataFrame:
    """Convert counts to weight packets under ``output_dir``, freeing the counts part by part."""
    order = len(counts_by_length)
    count_stats = {
        length: levels.collect_count_stats(MaterializedTable.union(tables).rows)
        for length, tables in counts_by_length.items()
    }
    default_backoff = {
        length: _discounts_by_fold(count_stats[length + 1])[:, 0]
        for length in range(1, order)
    }
    default_backoff[order] = np.ones(2)

    interpolate = partial(_interpolate_unigrams, count_stats[1], default_backoff[1])
    unigram_weights, unigram_probs = levels.interpolate_level(
        counts_by_length[1][0], None, router, interpolate, f"{output_dir}/1"
    )
    weights = [unigram_weights]
    for part in range(len(counts_by_length[order])):
        lower_order_probs = MaterializedTable(
            unigram_probs.rows.filter(f"part = {part}")
        )
        for length in range(2, order + 1):
            interpolate = partial(
                _interpolate_ngrams,
                length,
                count_stats[length],
                default_backoff[length],
            )
            level = counts_by_length[length][part]
            path = f"{output_dir}/{length}-{part}"
            level_weights, lower_order_probs = levels.interpolate_level(
                level, lower_order_probs, router, interpolate, path
            )
            weights.append(level_weights)
    unigram_probs.free()
    shape_packets = levels.send_weights(router, 0, _shape_weights(count_stats[1]))
    packets = MaterializedTable.union(weights).rows
    return packets.union(
        packets.sparkSession.createDataFrame(shape_packets).coalesce(1)
    )


def _discounts_by_fold(tally: np.ndarray) -> np.ndarray:
    """Return the discounts for counts 1 to 5 in each fold."""
    by_fold = [modified_discounts(*fold[1:5].tolist()) for fold in tally.sum(axis=1)]
    return np.array(by_fold)[:, [0, 1, 2, 2, 2]]


def _lookup_discounts(tally: np.ndarray, held: Records) -> np.ndarray:
    return _discounts_by_fold(tally)[
        held["shape"] >> SHAPE_BITS, np.minimum(held["count"], 5) - 1
    ]


def _unseen_word_probabilities(tally: np.ndarray) -> np.ndarray:
    """Return the probability of an out-of-vocabulary word for each fold and shape."""
    count_histogram = tally[:, :, 1:]
    total = tally[:, :, 0].sum(axis=1)
    total_discount = (count_histogram.sum(axis=1) * _discounts_by_fold(tally)).sum(
        axis=1
    )
    backoff_mass = np.divide(total_discount, total, out=np.ones(2), where=total > 0)
    unseen_probs = np.array(
        [
            backoff_mass[fold] * shape_probabilities(count_histogram[fold].sum(axis=1))
            for fold in (0, 1)
        ]
    )
    # The START token is never predicted, so it must not affect the score.
    unseen_probs[:, :END] = 1
    return unseen_probs.ravel()


def _shape_weights(tally: np.ndarray) -> Records:
    unseen_probs = _unseen_word_probabilities(tally)
    return _build_weight_records(
        0, np.arange(len(unseen_probs)) | _SHAPE_FLAG, lift=unseen_probs
    )


def _default_backoff_mass(mass_by_fold: np.ndarray, held: Records) -> np.ndarray:
    """Return each n-gram's default backoff mass, or 1 if it ends in ``END`` and is no context."""
    return np.where(
        held["shape"] & SHAPE_MASK == END, 1, mass_by_fold[held["shape"] >> SHAPE_BITS]
    )


def _interpolate_unigrams(
    tally: np.ndarray, usual: np.ndarray, held: Records, _: None
) -> tuple[np.ndarray, Records]:
    """Compute the probabilities and weights of unigrams, which back off to their word shapes."""
    backoff_probs = _unseen_word_probabilities(tally)[held["shape"]]
    total = tally[:, :, 0].sum(axis=1)[held["shape"] >> SHAPE_BITS]
    probs = (held["count"] - _lookup_discounts(tally, held)) / total + backoff_probs
    return probs, _build_weight_records(
        1, held["gram"], probs / backoff_probs, _default_backoff_mass(usual, held)
    )


def _interpolate_ngrams(
    length: int,
    tally: np.ndarray,
    usual: np.ndarray,
    held: Records,
    backed_off: np.ndarray,
) -> tuple[np.ndarray, Records]:
    """Compute higher-order probabilities, and weights for each n-gram and ``listed`` context."""
    context_starts = np.flatnonzero(held["opens"])
    context_sizes = np.diff(context_starts, append=len(backed_off))
    discount = _lookup_discounts(tally, held)
    total = np.add.reduceat(held["count"], context_starts)
    backoff_mass = np.add.reduceat(discount, context_starts) / total
    backoff_probs = np.repeat(backoff_mass, context_sizes) * backed_off
    probs = (held["count"] - discount) / np.repeat(total, context_sizes) + backoff_probs
    ngram_weights = _build_weight_records(
        length, held["gram"], probs / backoff_probs, _default_backoff_mass(usual, held)
    )

    listed_contexts = take(held, np.flatnonzero(held["listed"]))
    context_weights = _build_weight_records(
        length - 1,
        listed_contexts["context"],
        back_off=backoff_mass[held["listed"][context_starts]],
    )
    # A start-of-text context is not a lower-order n-gram, so it has no default mass to subtract.
    default_mass = np.where(
        listed_contexts["after_start"],
        1,
        _discounts_by_fold(tally)[listed_contexts["shape"] >> SHAPE_BITS, 0],
    )
    context_weights["back_off"] = context_weights["back_off"] - _to_fixed_point_log(
        default_mass
    )
    return probs, {
        name: np.concatenate([ngram_weights[name], context_weights[name]])
        for name in ngram_weights
    }


def _build_weight_records(
    length: int,
    hashes: np.ndarray,
    lift: np.ndarray | float = 1,
    back_off: np.ndarray | float = 1,
) -> Records:
    log_weights = _to_fixed_point_log(lift), _to_fixed_point_log(back_off)
    return dict(
        zip(
            WEIGHT_DTYPE.names,
            np.broadcast_arrays(length, hashes.view(np.int64), *log_weights),
        )
    )


def _to_fixed_point_log(factors: np.ndarray | float) -> np.ndarray:
    return np.rint(np.log(factors) * UNIT).astype(np.int32)


def _look_up(
    batches: Iterator[pa.RecordBatch], doc_router: ShuffleRouter, size: int
) -> Iterator[pa.RecordBatch]:
    """Stream occurrences against their shard's weights and emit partial sums routed by document."""
    packets = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    model, model_shard = None, None
    for (shard, is_occurrence), group in groupby(packets, lambda row: (row[0], row[2])):
        payloads = (payload for _, payload, _ in group)
        if not is_occurrence:
            model = _sum_weights_by_hash(unpack_records(WEIGHT_DTYPE, payloads))
            model_shard = shard
        elif shard == model_shard:
            for bundle in _bundle_by_size(payloads, size * _BYTES_PER_OCCURRENCE):
                sums = _score_occurrences(
                    model, unpack_records(_OCCURRENCE_DTYPE, bundle)
                )
                yield doc_router.send(
                    _SCORE_SUM_DTYPE,
                    shard,
                    levels.assign_shards(sums["doc_id"], doc_router),
                    sums,
                )
    release_memory()


def _sum_weights_by_hash(weights: Records) -> Records:
    length = weights["length"]
    lift = weights["lift"].astype(np.int64)
    scores = (
        (length == 0).astype(np.int64),
        lift * (length <= 1),
        lift + weights["back_off"],
    )
    return _sum_by_key(
        {"gram": weights["gram"], **dict(zip(_SCORE_FIELDS, scores))}, "gram"
    )


def _score_occurrences(model: Records, uses: Records) -> Records:
    sort_order = stable_argsort(uses["gram"])
    model_hashes = model["gram"].view(np.uint64)
    query_hashes = uses["gram"].view(np.uint64)[sort_order]
    model_rows = np.minimum(
        np.searchsorted(model_hashes, query_hashes), len(model_hashes) - 1
    )
    is_match = model_hashes[model_rows] == query_hashes
    query_rows, model_rows = sort_order[is_match], model_rows[is_match]
    scores = {
        name: uses["uses"][query_rows] * model[name][model_rows]
        for name in _SCORE_FIELDS
    }
    return _sum_by_key({"doc_id": uses["doc_id"][query_rows], **scores}, "doc_id")


def _sum_by_key(records: Records, key: str) -> Records:
    """Sum the score fields by ``key``. The result is sorted by key as an unsigned integer."""
    sort_order = stable_argsort(records[key])
    run_starts, _ = find_runs(records[key][sort_order])
    sums = {
        name: np.add.reduceat(records[name][sort_order], run_starts)
        for name in _SCORE_FIELDS
    }
    return {key: records[key][sort_order[run_starts]], **sums}


def _bundle_by_size(items: Iterable[Sized], size: int) -> Iterator[list]:
    """Group consecutive items into bundles with a total length of about ``size``."""
    bundle, bundle_size = [], 0
    for item in items:
        bundle.append(item)
        bundle_size += len(item)
        if bundle_size >= size:
            yield bundle
            bundle, bundle_size = [], 0
    if bundle_size:
        yield bundle
