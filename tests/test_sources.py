"""Tests for input tables, scratch storage and JSON Lines datasets."""

import gzip
import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from pageloom.plans.silver import build_silver_tables, refresh_silver_tables
from pageloom.sources import files
from pageloom.sources.datasets import TableDatasets
from pageloom.sources.json_lines import write_json_lines
from pageloom.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from pageloom.sources.tables import read_table, table_fingerprint
from pageloom.sources.versioned import VersionedTable
from tests import builders as b
from tests.builders import row_multiset, make_df


def pairs(spark, **values):
    return make_df(spark, "key string, value int", values.items())


def read_written_records(output_dir):
    lines = [
        line
        for path in Path(output_dir).glob("part-*")
        for line in path.read_bytes().splitlines()
    ]
    return [json.loads(line) for line in lines]


def test_reads_responses_from_json_lines(spark, tmp_path):
    row = b.response("t", [])
    (tmp_path / "query_responses.jsonl").write_text(
        f"\n{json.dumps(row, default=str)}\n"
    )
    assert row_multiset(read_table(spark, str(tmp_path), "query_responses")) == {
        tuple(row.values()): 1
    }
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "students")


def test_json_lines_preserve_nulls_and_microseconds(spark, tmp_path):
    df = make_df(
        spark, "name string, at timestamp", [(None, b.at(0).replace(microsecond=7))]
    )
    assert row_multiset(write_json_lines(df, f"{tmp_path}/out")) == row_multiset(df)
    assert read_written_records(tmp_path / "out") == [
        {"name": None, "at": "2024-03-01T00:00:00.000007Z"}
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(pairs(spark, a=1))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(pairs(spark, a=1))
    with scratch_scope(spark):
        scoped_files = materialize(outer_df).inputFiles()
    assert scoped_files and not any(files.exists(spark, path) for path in scoped_files)
    assert row_multiset(outer_df) == {("a", 1): 1}


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    files.write_text_atomically(spark, f"{tmp_path}/1.json", "first é")
    with pytest.raises(FileExistsError):
        files.write_text_atomically(spark, f"{tmp_path}/1.json", "second")
    assert files.read_text(spark, f"{tmp_path}/1.json") == "first é"


def test_silver_build_preserves_nulls_and_arrays_and_reports_problems(spark, tmp_path):
    properties = {
        "Tags": b.links("x", "y"),
        "Note": b.text(),
        "Ref": b.text("007"),
        "id": b.text("own"),
    }
    pages = [b.page("a/b", "p", properties), b.page("", "unreadable", None)]
    build_silver_tables(
        spark, b.write_input_tables(tmp_path / "in", table_pages=pages), str(tmp_path)
    )

    dataset_dir = TableDatasets(spark, f"{tmp_path}/silver_tables").location("a/b")
    timestamps = dict.fromkeys(
        ["created_time", "last_edited_time"], "2024-03-01T00:00:00.000000Z"
    )
    assert read_written_records(dataset_dir) == [
        {
            "id": "p",
            **timestamps,
            "workbook_id": "w",
            "Tags": ["x", "y"],
            "Note": None,
            "Ref": "007",
        }
    ]
    assert set(
        row_multiset(VersionedTable(spark, f"{tmp_path}/silver_problems").read())
    ) == {
        ("a/b", "p", "system_column", "id"),
        ("", "unreadable", "unreadable", None),
    }


def test_refresh_does_not_rewrite_other_tables(spark, tmp_path):
    data_dir = b.write_input_tables(
        tmp_path / "in",
        table_pages=[b.page("Roles", "p", {}), b.page("roles", "q", {})],
        workbooks=[b.workbook("w")],
        block_responses=b.block_tree("w", {"t1": "Roles", "t2": "roles"}),
        query_responses=[
            b.response(table, [b.result(f"new-{table}")]) for table in ("t1", "t2")
        ],
    )
    build_silver_tables(spark, data_dir, str(tmp_path))
    datasets = TableDatasets(spark, f"{tmp_path}/silver_tables")

    def get_other_table_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in Path(datasets.location("roles")).iterdir()
        }

    mtimes_before = get_other_table_mtimes()
    summary_df = refresh_silver_tables(spark, data_dir, str(tmp_path))
    assert row_multiset(summary_df, "table_name", "pages") == {
        ("Roles", 2): 1,
        ("roles", 1): 1,
    }
    assert get_other_table_mtimes() == mtimes_before
    assert datasets.location("Companies") is None


@pytest.mark.parametrize(
    "small_bytes", [0, 1 << 20], ids=["large index", "small index"]
)
def test_read_skips_overwritten_and_filtered_out_datasets(
    spark, tmp_path, monkeypatch, small_bytes
):
    monkeypatch.setattr("pageloom.sources.datasets._SMALL_INDEX_BYTES", small_bytes)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    datasets = TableDatasets(session, str(tmp_path))

    def overwrite(**records):
        lines_df = make_df(
            session, "table_name string, record string", [*records.items()] * 5000
        )
        datasets.overwrite(lines_df, lines_df)

    def corrupt_dataset(table_name):
        # Add a truncated gzip file so that any read of the dataset's directory fails.
        Path(datasets.location(table_name), "cut.txt.gz").write_bytes(
            gzip.compress(b"x")[:12]
        )

    overwrite()
    assert not row_multiset(datasets.read())
    overwrite(a="old", b="kept")
    corrupt_dataset("a")
    overwrite(a="new")
    assert row_multiset(datasets.read()) == {("a", "new"): 5000, ("b", "kept"): 5000}
    corrupt_dataset("b")
    assert row_multiset(datasets.read().filter("table_name = 'a'")) == {
        ("a", "new"): 5000
    }


def test_table_fingerprint_changes_only_when_its_files_change(spark, tmp_path):
    data_dir = b.write_input_tables(tmp_path, students=[], workbooks=[])
    fingerprints = [table_fingerprint(spark, data_dir, "students")]
    for table_name in ("workbooks", "students"):
        fingerprints.append(
            table_fingerprint(
                spark, b.write_input_tables(tmp_path, **{table_name: []}), "students"
            )
        )
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]
