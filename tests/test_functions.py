"""Test column expressions and naming rules."""

from datetime import UTC, date, datetime

import pytest

from pageloom.functions.expressions import text_literal
from pageloom.functions.json_text import is_json_object, parse_object
from pageloom.functions.names import (
    to_portable_name,
    sanitize_name,
    to_table_token,
    make_names_unique,
)
from pageloom.functions.text import ascii_lower, has_content, trim
from pageloom.functions.times import (
    format_gold_timestamp,
    format_iso_timestamp,
    utc_date,
)
from pageloom.operators.exports import profile_batches, parse_batches
from pageloom.operators.listings import build_listings
from tests.builders import (
    row_multiset,
    export_lines,
    make_df,
    page,
    response,
    make_silver_df,
)


def evaluate(spark, data_type, values, expression):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(expression).collect()]


def test_accepts_only_a_single_well_formed_json_object(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"unused": "of another type"}']
    # Synthetic inputs that are malformed JSON or not a single object.
    invalid = [
        None,
        "",
        "null",
        "7",
        "[{}]",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{}}",
    ]
    invalid += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": tru, "b": 1}',
        '{"a": 1,}',
        "<html></html>",
    ]
    invalid += [
        '{"a":1}],"x":[1',
        '{"a":1},{}],"x":[{}',
        '{"a":1},{}]}',
        '{"a":[{}',
        "{},null",
    ]
    parses_as_map = parse_object("value", "map<string, variant>").isNotNull()
    for is_valid in (is_json_object("value"), parses_as_map):
        results = evaluate(spark, "string", valid + invalid, is_valid)
        assert results == [True] * len(valid) + [False] * len(invalid)


def test_json_injection_is_rejected_in_export_lines_responses_and_pages(spark):
    # Synthetic payload that closes any JSON array it is wrapped in for parsing.
    payload = '{"results":[],"has_more":false}],"x":[1'
    lines_df = make_df(spark, "export_lines", export_lines({1: [payload]}))
    assert row_multiset(
        profile_batches(parse_batches(lines_df)), "records", "bad_lines"
    ) == {(0, 1): 1}
    responses_df = make_df(spark, "query_responses", [response("t", payload)])
    assert row_multiset(
        build_listings(responses_df), "accepted_responses", "complete"
    ) == {(0, False): 1}
    assert row_multiset(make_silver_df(spark, [page("T", "p", payload)]), "cells") == {
        (None,): 1
    }


def test_type_mismatch_nulls_only_the_affected_field(spark):
    parsed = parse_object("value", "struct<a: double, b: double>")
    assert evaluate(spark, "string", ['{"a": [1], "b": 2}'], parsed) == [(None, 2.0)]


@pytest.mark.parametrize(
    "text", ["it's", "a\\b\\", "${env:HOME}", "%_\\%", "é\n🙂", ""]
)
def test_text_round_trips_through_sql_literal(spark, text):
    assert spark.range(1).selectExpr(text_literal(text)).first()[0] == text


def test_trim_strips_only_leading_and_trailing_unicode_whitespace(spark):
    texts = [
        "\t\N{NO-BREAK SPACE}a b\N{LINE SEPARATOR}\n",
        "\N{ZERO WIDTH SPACE}a",
        " \t",
    ]
    assert evaluate(spark, "string", texts, trim("value")) == ["a b", texts[1], ""]
    assert evaluate(spark, "string", texts, has_content("value")) == [True, True, False]


def test_ascii_lower_preserves_non_ascii_letters(spark):
    assert evaluate(spark, "string", ["ÄBc"], ascii_lower("value")) == ["Äbc"]


def test_timestamps_are_truncated_in_utc_across_dst_and_before_epoch(spark):
    instants = [
        datetime(2024, 3, 10, 2, 30, 59, 900000, UTC),
        datetime(2024, 11, 3, 6, 30, 0, 1, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500000, UTC),
    ]
    assert evaluate(spark, "timestamp", instants, format_gold_timestamp("value")) == [
        "2024-03-10T02:30:59",
        "2024-11-03T06:30:00",
        "1969-12-31T23:59:59",
    ]
    assert evaluate(spark, "timestamp", instants, utc_date("value"))[0] == date(
        2024, 3, 10
    )
    formatted = evaluate(spark, "timestamp", instants, format_iso_timestamp("value"))
    assert [datetime.fromisoformat(text) for text in formatted] == instants


def test_naming_rules():
    assert to_table_token("Resumes & Profiles") == "ResumesProfiles"
    assert [sanitize_name(name) for name in ("Resumes_&_Profiles", "a,b#@")] == [
        "Resumes__Profiles",
        "ab",
    ]
    assert to_portable_name("v1.2_`Größe`&") == "v1_2__Größe_"


def test_unique_names_ignore_case():
    names = make_names_unique(["URL", "Url", "url_2", "id", "", "Ä", "ä"], taken=["ID"])
    assert names == ["URL", "Url_2", "url_2_2", "id_2", "unnamed", "Ä", "ä_2"]
