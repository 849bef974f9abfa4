"""Test that chunked windows match a single window over the whole partition."""

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from pageloom.operators.ordered import (
    min_after,
    sum_before,
    with_lag,
    with_running_aggregates,
)
from tests.builders import row_multiset, make_df

key_position_pairs = st.tuples(st.sampled_from("ab"), st.integers(0, 40))


@given(
    st.dictionaries(key_position_pairs, st.none() | st.integers(-9, 9), min_size=20),
    st.integers(1, 15),
)
def test_results_are_independent_of_chunk_size(spark, values, chunk_size):
    df = make_df(
        spark,
        "key string, at int, value int",
        [(*key_pos, v) for key_pos, v in values.items()],
    )
    chunk = expr(f"at div {chunk_size}")
    value = col("value")
    df = with_running_aggregates(
        df, ["key"], "at", chunk, total=sum_before(value), low=min_after(value)
    )
    df = with_lag(df, ["key"], "at", chunk, "value", "previous")

    expected = {}
    for key, position in values:
        preceding = [
            values[other]
            for other in sorted(values)
            if other[0] == key and other[1] < position
        ]
        following = [
            v
            for (k, pos), v in values.items()
            if k == key and pos > position and v is not None
        ]
        previous = preceding[-1] if preceding else None
        expected[
            key,
            position,
            sum(filter(None, preceding)),
            min(following, default=None),
            previous,
        ] = 1
    assert row_multiset(df, "key", "at", "total", "low", "previous") == expected
