"""Tokenization for the language model: every word gets its own token, however rare.

A token is a hash of its word, so encoding needs no vocabulary list. The lowest bits hold the word's
*shape*, such as whether it starts with a capital or ends in a comma, digit or symbol. The shape is
the only feature available for out-of-vocabulary words. A word that repeats the previous word is
encoded as the special ``DITTO`` token, so that an n-gram model can detect repetition of any word.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from pageloom.llm.kernels.arrays import mix64, lengths_to_offsets, expand_ranges
from pageloom.llm.kernels.text import TextBatch

# The bit above a token's shape bits is reserved for the model's fold.
SHAPE_BITS = 7
SHAPE_MASK = (1 << SHAPE_BITS) - 1
# Special tokens, each of which is also its own shape.
START, END, DITTO = 1, 2, 3

# Classes for a word's first and last byte. Lowercase letters and non-ASCII bytes are class 0.
_BYTE_CLASSES = (
    "",
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "\"'()[]",
    "#$%&*+-/<=>@\\^_`{|}~",
)
_CLASS_BY_BYTE = np.array(
    [
        sum(
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES)
            if chr(code) in chars
        )
        for code in range(256)
    ],
    np.uint16,
)
SHAPES = range(DITTO + 1, DITTO + 1 + len(_BYTE_CLASSES) ** 2)
# Number of unseen words assumed to share a shape's probability mass with the observed words.
WORDS_PER_SHAPE = 1000


def encode(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens of all texts, each wrapped in ``START``/``END``, and the count per text."""
    words = TextBatch.of(column).words()
    codes, hashes = words.texts.codes, words.hashes()
    first_class = _CLASS_BY_BYTE[codes[words.starts]]
    last_class = _CLASS_BY_BYTE[codes[words.starts + words.lengths - 1]]
    word_tokens = mix64(hashes) << (SHAPE_BITS + 1) | (
        SHAPES.start + first_class * len(_BYTE_CLASSES) + last_class
    )
    is_repeat = np.zeros(len(hashes) + 1, bool)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[words.offsets] = False
    word_tokens[is_repeat[:-1]] = DITTO

    counts = words.counts + 2
    offsets = lengths_to_offsets(counts)
    tokens = np.full(offsets[-1], END, np.uint64)
    tokens[offsets[:-1]] = START
    tokens[expand_ranges(offsets[:-1] + 1, words.counts)] = word_tokens
    return tokens, counts


def shape_probabilities(distinct_counts: np.ndarray) -> np.ndarray:
    """Estimate a word's probability from its shape alone, given distinct word counts per shape."""
    shape_mass = (distinct_counts + 1) / (distinct_counts.sum() + SHAPES.stop - END)
    return shape_mass / np.where(
        np.arange(len(distinct_counts)) < SHAPES.start,
        1,
        distinct_counts + WORDS_PER_SHAPE,
    )


def with_fold(texts: DataFrame) -> DataFrame:
    """Add a ``fold`` column (0 or 1) from the text hash, so that exact duplicates share a fold."""
    return texts.withColumn("fold", pmod(xxhash64("text"), lit(2)))
