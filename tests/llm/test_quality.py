"""Test the Kneser-Ney model against a recursive reference and the classifier on held-out labels."""

import math
import string
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest

from pageloom.llm.corpus import Corpus
from pageloom.llm.quality.classifier import classify_quality
from pageloom.llm.quality.kneser_ney import (
    FALLBACK_DISCOUNTS,
    KneserNey,
    count_document_ngrams,
    modified_discounts,
    compute_perplexities,
)
from pageloom.llm.quality.vocabulary import (
    DITTO,
    END,
    SHAPE_MASK,
    SHAPES,
    START,
    WORDS_PER_SHAPE,
    encode,
)
from pageloom.sources.tables import read_table
from tests.builders import row_multiset, make_df
from tests.llm.corpora import documents, prose, with_edge_case_rows


def reference_kneser_ney(texts, order):
    """Return an interpolated modified Kneser-Ney function for P(last token | context)."""
    counts = {
        order: Counter(
            gram for tokens in texts for gram in extract_ngrams(tokens, order)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(gram[1:] for gram in counts[length + 1])
    continuations = defaultdict(dict)
    for level in counts.values():
        discounts = modified_discounts(
            *(Counter(level.values())[n] for n in range(1, 5))
        )
        for gram, count in level.items():
            continuations[gram[:-1]][gram[-1]] = count, discounts[min(count, 3) - 1]
    shape_counts = Counter(token & SHAPE_MASK for (token,) in counts[1])

    def base_probability(shape):
        shape_prob = (shape_counts[shape] + 1) / (
            shape_counts.total() + len([END, DITTO, *SHAPES])
        )
        return shape_prob / (
            shape_counts[shape] + WORDS_PER_SHAPE if shape in SHAPES else 1
        )

    def probability(gram):
        lower = (
            probability(gram[1:])
            if len(gram) > 1
            else base_probability(gram[0] & SHAPE_MASK)
        )
        if not (seen := continuations[gram[:-1]]):
            return lower
        count, discount = seen.get(gram[-1], (0, 0))
        total, backoff_mass = map(sum, zip(*seen.values()))
        return (count - discount + backoff_mass * lower) / total

    return probability


def extract_ngrams(tokens, order):
    padded = [START] * (order - 2) + tokens
    return [tuple(padded[start : start + order]) for start in range(len(tokens) - 1)]


def test_discounts_are_derived_from_counts_of_counts():
    assert modified_discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        modified_discounts(3, 0, 0, 0)
        == modified_discounts(9, 1, 50, 0)
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize("order", [2, 3, 4])
def test_sharded_scores_match_out_of_fold_reference(spark, monkeypatch, order):
    monkeypatch.setattr("pageloom.llm.quality.kneser_ney._PARTITION_GRAMS", 300)
    monkeypatch.setattr("pageloom.llm.quality.kneser_ney._PARTITION_USES", 1500)
    rng = Random(4)
    texts = {
        n: f"{prose(rng, rng.randrange(60), 30)} Rare{n}, {prose(rng, 9, 4)}."
        for n in range(150)
    }
    texts |= {150: None, 151: "", 152: prose(rng, 5000, 40)}
    corpus = Corpus.of(documents(spark, with_edge_case_rows(texts)))
    model = KneserNey.train(corpus, spark.range(100).toDF("doc_id"), order)

    folds = dict(corpus.texts.selectExpr("doc_id", "pmod(xxhash64(text), 2)").collect())
    tokens = {
        n: encode(pa.array([text], pa.string()))[0].tolist()
        for n, text in texts.items()
    }
    train_sets = [[tokens[n] for n in range(100) if folds[n] != f] for f in (0, 1)]
    models = [reference_kneser_ney(train_set, order) for train_set in train_sets]
    context = (START,) * (order - 2) + (tokens[0][1],)
    seen = {token for text in train_sets[0] for token in text[1:]} | {DITTO}
    total = sum(models[0]((*context, token)) for token in seen)
    total += sum(WORDS_PER_SHAPE * models[0]((*context, unseen)) for unseen in SHAPES)
    assert total == pytest.approx(1)
    assert DITTO in tokens[152] and tokens[150] == [START, END]

    def perplexity(n, length=order):
        grams = [gram[-length:] for gram in extract_ngrams(tokens[n], order)]
        probabilities = [models[folds[n]](gram) for gram in grams]
        return math.exp(-sum(map(math.log, probabilities)) / len(probabilities))

    scores = model.score(corpus).collect()
    assert {row.doc_id: row.n_words for row in scores} == {
        n: len(tokens[n]) - 2 for n in texts
    }
    expected = {n: perplexity(n) for n in texts}
    assert {row.doc_id: row.perplexity for row in scores} == pytest.approx(
        expected, rel=1e-5
    )
    expected = {n: perplexity(n, 1) for n in texts}
    assert {row.doc_id: row.word_perplexity for row in scores} == pytest.approx(
        expected, rel=1e-5
    )


def test_processing_folds_sequentially_gives_same_scores(spark):
    rng = Random(5)
    texts = {n: prose(rng, rng.randrange(40), 30) for n in range(60)} | {60: None}
    corpus = Corpus.of(documents(spark, texts.items()))
    trusted = spark.range(40).toDF("doc_id")
    expected = row_multiset(KneserNey.train(corpus, trusted, 2).score(corpus))
    assert row_multiset(compute_perplexities(corpus, trusted, 2)) == expected and len(
        expected
    ) == len(texts)


def test_join_input_scales_linearly_with_corpus_size(spark):
    text = " ".join(f"w{n}" for n in range(100))

    def count_ngram_rows(num_docs, parts):
        corpus = Corpus.of(documents(spark, [(n, text) for n in range(num_docs)]))
        return sum(
            count_document_ngrams(corpus, 3, part, parts).count()
            for part in range(parts)
        )

    # Each text yields 309 rows: three n-grams ending at each of its 102 tokens, plus three shapes.
    assert [count_ngram_rows(10, 1), count_ngram_rows(50, 3)] == [10 * 309, 50 * 309]


def test_thresholds_are_per_language_with_pooled_fallback(spark):
    rng = Random(6)
    rows = [(n, prose(rng, 40, 30), "en") for n in range(40)] + [
        (40, prose(rng, 40), "xx")
    ]
    rows += [(41, rows[40][1], "xx"), (42, rows[0][1], "yy"), (43, rows[0][1], None)]
    classified = classify_quality(
        documents(spark, rows), spark.range(41).toDF("doc_id"), order=2
    )
    by_id = {row.doc_id: row for row in classified.collect()}
    # A duplicate of a language's only trusted text falls exactly on all of its thresholds.
    assert by_id[41].keep and by_id[41].perplexity == by_id[41].most_perplexity
    pooled = (by_id[0].least_perplexity, by_id[40].most_perplexity)
    assert {
        (by_id[n].least_perplexity, by_id[n].most_perplexity) for n in (42, 43)
    } == {pooled}


def test_learns_context_of_rare_words_in_large_vocabulary(spark):
    # 40,000 synthetic words of the same shape, each occurring once per fold.
    lines = [
        " ".join(f"w{n}x" for n in range(i, i + 100)) for i in range(0, 40_000, 100)
    ]
    padded = make_df(
        spark, "text string", [(line + " " * n,) for line in lines for n in range(30)]
    )
    fold_rows = padded.selectExpr(
        "trim(text)", "pmod(xxhash64(text), 2)", "text"
    ).collect()
    train_texts = {(line, fold): text for line, fold, text in fold_rows}.values()
    test_texts = [
        lines[-1],
        " ".join(reversed(lines[-1].split())),
        lines[-1].replace("w", "v"),
    ]

    docs = documents(spark, enumerate(train_texts))
    model = KneserNey.train(Corpus.of(docs), docs)
    scores = model.score(Corpus.of(documents(spark, enumerate(test_texts)))).orderBy(
        "doc_id"
    )
    in_order, backwards, unseen = (row.perplexity for row in scores.collect())
    assert 100 * in_order < backwards != pytest.approx(unseen)
    assert (
        model.weights.filter("length = 1").select("gram").distinct().count()
        == 2 * 40_002
    )


def test_drops_low_quality_and_keeps_clean_held_out_documents(spark, samples):
    docs, labels = (
        read_table(spark, str(samples / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    classified = classify_quality(docs, labels.filter("quality = 1 AND doc_id % 2 = 0"))
    held_out = classified.join(labels, "doc_id").filter("doc_id % 2 = 1 OR quality = 0")
    counts = row_multiset(held_out, "quality", "keep")
    assert counts[1, True] >= 0.98 * (counts[1, True] + counts[1, False])
    assert counts[0, False] >= 0.95 * (counts[0, True] + counts[0, False])
    assert (
        len(row_multiset(classified, "lang", "most_perplexity"))
        == len(row_multiset(classified, "most_perplexity"))
        == 4
    )


@pytest.mark.parametrize(
    "scale",
    [
        "sf0.1",
        pytest.param(
            "sf0.01",
            marks=pytest.mark.xfail(
                reason="with a few hundred trusted texts, a sixth of the word salad passes",
                raises=AssertionError,
                strict=True,
            ),
        ),
    ],
)
def test_drops_shuffled_words_and_random_letters(spark, samples, scale):
    docs, labels = (
        read_table(spark, str(samples / scale), name)
        for name in ("documents", "labels")
    )
    docs = docs.select("doc_id", "text", "lang")
    trusted = labels.filter("quality = 1")
    originals = docs.join(trusted, "doc_id", "left_semi").filter("length(text) > 1000")
    # Build synthetic negative examples by deliberately corrupting clean texts.
    rng, rows = Random(0), []
    for _, text, lang in sorted(originals.collect()):
        words = rng.sample(text.split(), len(text.split()))
        letters = (
            "".join(rng.choices(string.ascii_lowercase, k=len(word))) for word in words
        )
        for corrupted in (words, letters):
            rows.append((-1 - len(rows), " ".join(corrupted), lang))
    corrupted_df = make_df(spark, "doc_id bigint, text string, lang string", rows)
    keep_by_id = dict(
        classify_quality(docs.union(corrupted_df), trusted)
        .select("doc_id", "keep")
        .collect()
    )

    def keep_rate(subset):
        return sum(keep_by_id[row[0]] for row in subset) / len(subset)

    assert keep_rate(rows[::2]) <= 0.1
    assert keep_rate(rows[1::2]) <= 0.02
    assert keep_rate(originals.collect()) >= 0.98


def test_drops_only_blank_documents_without_trusted_text(spark):
    docs = documents(
        spark,
        [(1, "any words", "en"), (2, "any words", None), (3, " ", "en"), (4, None)],
    )
    classified = classify_quality(
        docs, make_df(spark, "doc_id bigint", [(None,), (9,), (9,)])
    )
    assert set(row_multiset(classified, "doc_id", "keep")) == {
        (1, True),
        (2, True),
        (3, False),
        (4, False),
    }


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, []).drop("lang")
    assert classify_quality(empty_df, empty_df).isEmpty()
