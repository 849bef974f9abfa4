"""Test that the gold table export is complete and compressed."""

import gzip
import json

from pageloom.plans.gold import export_gold_table
from tests import builders as b


def test_export_preserves_null_fields_and_compresses_tenfold(spark, tmp_path):
    pages = [b.page("Levels", f"level{n}", b.named(f"L{n}")) for n in range(300)]
    data_dir = b.write_input_tables(
        tmp_path / "in", table_pages=pages, students=[b.student("ann", "w")]
    )
    gold_df = export_gold_table(spark, data_dir, str(tmp_path))

    compressed = b"".join(
        part.read_bytes() for part in tmp_path.glob("gold_export/part-*")
    )
    lines = gzip.decompress(compressed).splitlines()
    assert [list(json.loads(line)) for line in lines] == [gold_df.columns] * 300
    assert 10 * len(compressed) < sum(map(len, lines))
    assert b.row_multiset(gold_df, "LevelsID", "LevelsName") == {
        (f"level{n}", f"L{n}"): 1 for n in range(300)
    }
