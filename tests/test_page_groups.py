"""Test that page grouping runs connected components on a compact edge list."""

from unittest.mock import patch

from pageloom.operators import links
from pageloom.sources.tables import read_table
from tests import builders as b


def test_connected_components_receives_deduplicated_integer_edges(spark, tmp_path):
    links_by_page = {"a": ["b", "b", "gone"], "b": ["a", "c"], "c": [], "d": ["gone"]}
    rows = [
        b.page("Jobs", name, {"Next": b.links(*ids)})
        for name, ids in links_by_page.items()
    ]
    pages_df = read_table(
        spark, b.write_input_tables(tmp_path, table_pages=rows), "table_pages"
    )
    with patch.object(
        links, "connected_components", wraps=links.connected_components
    ) as components_spy:
        groups_df = links.find_connected_pages(pages_df)
    (edges_df,) = components_spy.call_args.args
    assert (
        dict(edges_df.dtypes) == {"source": "bigint", "target": "bigint"}
        and edges_df.count() == 2
    )
    assert b.row_multiset(groups_df) == {(name, "a", 3, 1): 1 for name in "abc"} | {
        ("d", "d", 1, 1): 1
    }
