"""Document language identification using a recurrent network over UTF-8 bytes.

Each text is split into segments, which a bidirectional network processes in batches. The network
predicts language probabilities for every byte, and these are averaged over the whole document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col

from pageloom.functions.expressions import quote
from pageloom.llm.corpus import map_blocks
from pageloom.llm.kernels.arrays import expand_ranges
from pageloom.llm.kernels.gru import PAD, ByteGru
from pageloom.llm.kernels.learning import optimize_adam
from pageloom.llm.kernels.text import TextBatch
from pageloom.llm.workspace import settle
from pageloom.operators.joins import skew_join

UNDETERMINED = "und"
# Maximum number of training segments (one per document) collected to the driver.
SAMPLE_SEGMENTS = 12_000
SEGMENT_BYTES = 96

_TRAINING_LANES, _READING_LANES = 48, 1024


@dataclass(frozen=True)
class LanguageIdModel:
    """A classifier whose labels are ``languages``, which is empty if there was no training data."""

    languages: list[str]
    network: ByteGru

    def probabilities(self, texts: TextBatch) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes."""
        segment_counts = -(-texts.lengths // SEGMENT_BYTES)
        rows = np.repeat(np.arange(len(segment_counts)), segment_counts)
        offsets = expand_ranges(0, segment_counts) * SEGMENT_BYTES
        totals = np.zeros((len(segment_counts), len(self.languages)))
        for start in range(0, len(rows), _READING_LANES):
            batch_rows, batch_offsets = (
                values[start : start + _READING_LANES] for values in (rows, offsets)
            )
            byte_probs = self.network.probabilities(
                _extract_segments(texts, batch_rows, batch_offsets)
            )
            np.add.at(totals, batch_rows, byte_probs.sum(axis=1).T)
        return np.minimum(totals / np.maximum(texts.lengths, 1)[:, None], 1)


def sample_training_segments(
    docs: DataFrame, most: int = SAMPLE_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Sample up to ``most`` rows of ``lang`` and ``segment``, roughly balanced across languages."""
    labelled_df = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    offset_expr = (
        f"pmod(xxhash64(text), greatest(octet_length(text) - {SEGMENT_BYTES - 1}, 1))"
    )
    segments_df = labelled_df.selectExpr(
        "lang",
        f"substring(binary(text), int({offset_expr}) + 1, {SEGMENT_BYTES}) AS segment",
        f"shiftrightunsigned(xxhash64({seed}, text), 11) / pow(2, 53) AS draw",
    )
    # Duplicates have the same draw. Counting them would undersample the language's other texts.
    counts_df = settle(
        segments_df.groupBy("lang").agg(approx_count_distinct("draw").alias("texts"))
    )
    samples_per_language = most / max(1, counts_df.count())
    ranked_df = skew_join(segments_df, counts_df, "lang").selectExpr(
        "draw * texts AS rank", "lang", "segment"
    )
    sampled_df = ranked_df.filter(col("rank") < samples_per_language).distinct()
    return sampled_df.orderBy(*sampled_df.columns).limit(most).drop("rank")


def train_language_model(
    docs: DataFrame,
    sample_segments: int = SAMPLE_SEGMENTS,
    width: int = 8,
    steps: int = 200,
    seed: int = 0,
) -> LanguageIdModel:
    """Train the network on a language-balanced sample of ``text`` and ``lang``.

    Rows with a null language or no letters are ignored. Each sampled document contributes one
    segment from a pseudorandom offset, and duplicate texts count once. The sample depends only on
    the texts, not on row order or partitioning.
    """
    sample = sample_training_segments(docs, sample_segments, seed).toArrow()
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), str), return_inverse=True
    )
    rng = np.random.default_rng(seed)
    texts = TextBatch.of(sample["segment"])
    network = ByteGru.untrained(len(languages), width, rng)

    def compute_gradients() -> dict[str, np.ndarray]:
        rows = rng.integers(len(labels), size=_TRAINING_LANES)
        # Truncate some segments to mimic the shorter final segment of a text.
        offsets = rng.integers(texts.lengths[rows]) * (
            rng.random(_TRAINING_LANES) < 0.3
        )
        return network.gradients(_extract_segments(texts, rows, offsets), labels[rows])

    optimize_adam(
        network.weights,
        compute_gradients,
        steps if len(languages) > 1 else 0,
        rate=0.03,
    )
    return LanguageIdModel(languages.tolist(), network)


def identify_languages(
    docs: DataFrame, model: LanguageIdModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``carry`` columns, ``lang_pred`` and its probability ``score`` for each row.

    Predictions use only ``text``, which is never truncated. Texts that are null or have no letters
    are labelled ``und`` with score 0, as are all texts if the model has no languages. Ties go to
    the language that sorts first. Duplicate rows and null ids are preserved, and empty input
    produces an empty result.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        has_letter = pc.match_substring_regex(batch["text"], r"\p{L}").fill_null(False)
        valid_rows = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
        label_ids = np.full(len(batch), len(model.languages))
        scores = np.zeros(len(batch))
        if model.languages:
            probs = model.probabilities(TextBatch.of(batch["text"].take(valid_rows)))
            label_ids[valid_rows], scores[valid_rows] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        predictions = batch.select(list(carry)).append_column(
            "lang_pred", labels.take(label_ids)
        )
        yield predictions.append_column("score", pa.array(scores))

    schema = f"{docs.select(*map(quote, carry)).schema.toDDL()}, lang_pred string, score double"
    return map_blocks(
        docs.select(*map(quote, dict.fromkeys([*carry, "text"]))), predict, schema
    )


def _extract_segments(
    texts: TextBatch, rows: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the padded segment at each row and offset, shaped (SEGMENT_BYTES, batch size)."""
    positions = offsets + np.arange(SEGMENT_BYTES)[:, None]
    codes = texts.codes.take(texts.starts[rows] + positions, mode="clip")
    return np.where(positions < texts.lengths[rows], codes, np.int16(PAD))
