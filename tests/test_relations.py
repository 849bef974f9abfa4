"""Tests for exploding relations, lookup joins and unions."""

from collections import Counter
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pageloom.operators.joins import lookup_join
from pageloom.operators.relations import explode_combinations, split_large_pages
from pageloom.operators.stacking import union_by_name
from tests.builders import row_multiset, make_df

LIST_COLUMNS = ["a", "b", "c"]
id_lists = st.none() | st.lists(st.sampled_from(["x", "y", "z", None]), max_size=5)


@given(
    st.lists(st.tuples(id_lists, id_lists, id_lists), min_size=5), st.integers(1, 12)
)
def test_exploded_shards_equal_cartesian_product(spark, pages, max_shard_rows):
    schema = "id int, a array<string>, b array<string>, c array<string>"
    df = make_df(spark, schema, [(key, *lists) for key, lists in enumerate(pages)])
    exploded = explode_combinations(
        split_large_pages(df, LIST_COLUMNS, "shard", max_shard_rows), *LIST_COLUMNS
    ).toArrow()
    assert row_multiset(exploded, "id", *LIST_COLUMNS) == Counter(
        (key, *combination)
        for key, lists in enumerate(pages)
        for combination in product(*(items or [None] for items in lists))
    )
    assert max(row_multiset(exploded, "id", "shard").values()) <= max_shard_rows


def test_lookup_join_suffixes_overlapping_columns(spark):
    people_df = make_df(
        spark, "Notes string, Company string", [("mine", "c"), ("lone", None)]
    )
    companies_df = make_df(
        spark, "ID string, Notes string", [("c", "theirs"), (None, "no id")]
    )
    joined_df = lookup_join(people_df, companies_df, "Company", "ID")
    assert joined_df.columns == ["Notes_x", "Company", "ID", "Notes_y"]
    assert set(row_multiset(joined_df)) == {
        ("mine", "c", "c", "theirs"),
        ("lone", None, None, None),
    }


def test_missing_join_key_raises_unless_lookup_is_optional(spark, caplog):
    people_df = make_df(spark, "Name string", [])
    locations_df = make_df(spark, "ID string", [])
    with pytest.raises(ValueError, match="Location"):
        lookup_join(people_df, locations_df, "Location", "ID")
    assert (
        lookup_join(people_df, locations_df, "Location", "ID", optional=True)
        is people_df
    )
    assert "there is no column Location" in caplog.text


def test_union_null_fills_missing_columns_and_casts_conflicting_types_to_string(spark):
    union_df = union_by_name(
        [
            make_df(spark, "v array<string>, n int", [(["a"], 1)]),
            make_df(spark, "v double", [(2.5,), (2.5,)]),
            make_df(spark, "n int, v string", [(3, "x")]),
        ]
    )
    assert row_multiset(union_df, "v", "n") == {
        ('["a"]', 1): 1,
        ("2.5", None): 2,
        ("x", 3): 1,
    }


def test_union_rejects_column_names_that_differ_only_in_case(spark):
    with pytest.raises(ValueError, match="only in case"):
        union_by_name(
            [make_df(spark, "URL string", []), make_df(spark, "Url string", [])]
        )
