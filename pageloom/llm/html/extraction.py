"""Boilerplate removal with a neural sequence labeller (Leonhardt et al., 2020).

A bidirectional LSTM classifies each leaf in the context of the whole page, so a short line can be
main text in the middle of an article but a menu item next to other links. There are no hand-labelled
pages, so the model is trained on weak labels from sampled pages whose markup identifies the article,
and on synthetic pages generated from their words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, octet_length

from pageloom.functions.expressions import quote
from pageloom.llm.corpus import map_blocks
from pageloom.llm.html.layouts import generate_synthetic_page
from pageloom.llm.html.leaves import (
    N_FEATURES,
    Leaf,
    featurize_leaves,
    parse_leaves,
    leaves_to_text,
)
from pageloom.llm.html.markup import BOILERPLATE_MASK, REGION_BITS, TAG_BITS
from pageloom.llm.kernels.learning import optimize_adam
from pageloom.llm.kernels.lstm import SequenceLstm

# Maximum number of pages collected to the driver for training, and maximum size of each.
SAMPLE_PAGES, SAMPLE_PAGE_BYTES = 200, 200_000
SYNTHETIC_PAGES = 1000

_PAGES_PER_STEP = 16
_BLOCK_BYTES = 1 << 20
# Extra vocabulary for synthetic pages, since the sample may not yield any words.
_FILLER_WORDS = (
    "The mapping of the northern valley began in spring, and took a year.".split()
)


def train_labeller(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    sample_page_bytes: int = SAMPLE_PAGE_BYTES,
    laid_out_pages: int = SYNTHETIC_PAGES,
    hidden_size: int = 16,
    steps: int = 400,
    seed: int = 0,
) -> SequenceLstm:
    """Train the labeller on a deterministic sample of the ``html`` column.

    The sample is independent of row order and partitioning. It has at most ``sample_pages`` pages;
    pages larger than ``sample_page_bytes`` are skipped rather than truncated.
    """
    fraction = sample_pages / max(1, pages.count())
    sample_key = expr(f"shiftrightunsigned(xxhash64({seed}, html), 11) / pow(2, 53)")
    sampled_df = pages.select("html").filter(
        (octet_length("html") <= sample_page_bytes) & (sample_key < fraction)
    )
    sample = [
        parse_leaves(html)
        for (html,) in sampled_df.distinct().orderBy(sample_key).take(sample_pages)
    ]

    labelled = [
        (leaves, labels) for leaves in sample if (labels := labels_from_markup(leaves))
    ]
    main_texts = (
        leaf.text for leaves, labels in labelled for leaf in compress(leaves, labels)
    )
    words = [word for text in main_texts for word in text.split()] + _FILLER_WORDS * 100
    layout_rng = Random(seed)
    labelled += [
        generate_synthetic_page(words, layout_rng) for _ in range(laid_out_pages)
    ]
    examples = [
        (featurize_leaves(leaves), np.array(labels)) for leaves, labels in labelled
    ]

    rng = np.random.default_rng(seed)
    model = SequenceLstm.untrained(N_FEATURES, hidden_size, rng)

    def compute_batch_gradients() -> dict[str, np.ndarray]:
        features, labels = zip(
            *(examples[i] for i in rng.integers(len(examples), size=_PAGES_PER_STEP))
        )
        lengths = np.array([len(page_labels) for page_labels in labels])
        return model.gradients(
            np.concatenate(features), lengths, np.concatenate(labels)
        )

    optimize_adam(model.weights, compute_batch_gradients, steps, rate=0.02)
    return model


def labels_from_markup(leaves: Sequence[Leaf]) -> list[bool] | None:
    """Derive a main-text label for each leaf from the page's article or ``<main>`` markup.

    Returns ``None`` unless the markup identifies more than 10% of the page's text as main text.
    """

    def is_main(path: int, landmark_bit: int) -> bool:
        exclude_mask = (
            BOILERPLATE_MASK & ~REGION_BITS["header"]
            if path & TAG_BITS["h1"]
            else BOILERPLATE_MASK
        )
        return bool(path & landmark_bit) and not path & exclude_mask

    text_lengths = [len(leaf.text) for leaf in leaves]
    for landmark_bit in (REGION_BITS["article"], TAG_BITS["main"]):
        labels = [is_main(leaf.path, landmark_bit) for leaf in leaves]
        if 10 * sum(compress(text_lengths, labels)) > sum(text_lengths):
            return labels
    return None


def extract_main_text(
    pages: DataFrame, labeller: SequenceLstm, carry: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return the ``carry`` columns and the main ``text`` of each row's ``html``, one block per line.

    Pages are never truncated, and malformed markup is parsed leniently, as in a browser. A page that
    is null or has no main text yields an empty string, and a leaf with a probability of exactly 0.5
    is dropped. Duplicate rows and null ids are preserved, a ``carry`` column named ``text`` is
    replaced by the output, other columns are ignored, and empty input gives an empty result.
    """
    carry = [name for name in carry if name.lower() != "text"]

    def extract_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        parsed_pages = [parse_leaves(html) for html in batch["html"].to_pylist()]
        features = featurize_leaves(
            [leaf for leaves in parsed_pages for leaf in leaves]
        )
        probs = labeller.probabilities(
            features, np.array([len(leaves) for leaves in parsed_pages])
        )
        is_main = iter((probs > 0.5).tolist())
        texts = [
            leaves_to_text([leaf for leaf in leaves if next(is_main)])
            for leaves in parsed_pages
        ]
        yield batch.select(list(carry)).append_column(
            "text", pa.array(texts, pa.string())
        )

    schema = f"{pages.select(*map(quote, carry)).schema.toDDL()}, text string"
    input_df = pages.select(*map(quote, dict.fromkeys([*carry, "html"])))
    return map_blocks(input_df, extract_batch, schema, "html", _BLOCK_BYTES)
