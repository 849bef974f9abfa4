"""Tests for language identification, evaluated on held-out documents."""

import pytest

from pageloom.llm.language_id import (
    sample_training_segments,
    identify_languages,
    train_language_model,
)
from pageloom.sources.tables import read_table
from tests.builders import row_multiset
from tests.llm.corpora import documents


@pytest.fixture(scope="module")
def docs(spark, samples):
    return read_table(spark, str(samples / "sf0.01"), "documents")


@pytest.fixture(scope="module")
def model(docs):
    return train_language_model(docs.filter("doc_id % 2 = 0"))


def test_identifies_language_of_held_out_documents(docs, model):
    rows = identify_languages(
        docs.filter("doc_id % 2 = 1"), model, carry=["lang"]
    ).collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.98 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_prediction_uses_full_text_not_just_prefix(spark, docs, model):
    english, german = (
        docs.filter(f"lang = '{lang}' AND n_chars > 2000").first().text
        for lang in ("en", "de")
    )
    (row,) = identify_languages(
        documents(spark, [(1, english[:2000] + german * 100)]), model
    ).collect()
    assert row.lang_pred == "de"


def test_texts_without_letters_are_undetermined_and_not_dropped(spark, model):
    rows = [(1, None), (1, None), (None, ""), (2, " 12 ²?! 🙂")]
    result_df = identify_languages(
        documents(spark, rows).selectExpr("*", "1 AS score"), model
    )
    assert row_multiset(result_df) == {
        (1, "und", 0.0): 2,
        (None, "und", 0.0): 1,
        (2, "und", 0.0): 1,
    }
    unseen_script_df = identify_languages(documents(spark, [(1, "語")]), model)
    assert unseen_script_df.first().lang_pred in model.languages
    assert identify_languages(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("xx", ("xx", 1.0))]
)
def test_model_supports_zero_or_one_language(spark, lang, expected):
    model = train_language_model(
        documents(spark, [(1, "some text", lang), (2, None, "yy"), (3, "1", "zz")])
    )
    assert row_multiset(identify_languages(documents(spark, [(1, "more")]), model)) == {
        (1, *expected): 1
    }


def test_duplicates_do_not_shrink_training_sample_for_their_language(spark):
    texts_df = spark.range(400).selectExpr(
        "concat('text ', id) AS text", "if(id < 200, 'xx', 'yy') AS lang"
    )
    duplicates_df = spark.range(20_000).selectExpr("'text 0' AS text", "'xx' AS lang")
    sample_df = sample_training_segments(texts_df.union(duplicates_df), most=100)
    assert row_multiset(sample_df) == row_multiset(
        sample_training_segments(texts_df, most=100)
    )
    lang_counts = row_multiset(sample_df, "lang")
    assert (
        len(lang_counts) == 2
        and min(lang_counts.values()) >= 35
        and lang_counts.total() <= 100
    )
