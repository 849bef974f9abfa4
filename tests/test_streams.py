"""Tests that stream output is independent of input order, batching, restarts and replays."""

import pyarrow.parquet as pq
import pytest

from pageloom.sources.versioned import VersionedTable
from pageloom.stores.warehouse import Warehouse
from pageloom.streaming import exports, pages, responses, runner
from tests import builders as b
from tests.builders import row_multiset

STREAMS = [
    (pages, "stream_silver_upsert", "table_pages"),
    (pages, "stream_edit_activity", "table_pages"),
    (responses, "stream_table_freshness", "query_responses"),
    (responses, "stream_sync_gold", "query_responses"),
    (responses, "stream_discover_and_load", "block_responses"),
    (responses, "stream_added_properties", "query_responses"),
    (exports, "stream_warehouse_load", "export_lines"),
]


def fail_before_checkpoint(stream_df, store_path, apply_batch, trigger_interval):
    def apply_and_fail(batch_df, batch_id):
        apply_batch(batch_df, batch_id)
        raise RuntimeError("stopped on purpose")

    runner.run_stream(stream_df, store_path, apply_and_fail, trigger_interval)


def test_retry_after_failure_between_warehouse_writes_is_idempotent(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.start_with(b.make_df(spark, "load_id bigint, entity string", []))
    batch = {1: [{"entity": "Roles", "unknown": 1}, {"Entity": 5}, "no JSON", " "]}
    lines_df = b.make_df(spark, "export_lines", b.export_lines(batch))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "delete_and_append", lambda *_, **__: 1 / 0)
        warehouse.upsert_lines(lines_df, 0)
    warehouse.upsert_lines(lines_df, 0)

    assert row_multiset(warehouse.table.read()) == {(1, "Roles"): 1}
    assert row_multiset(warehouse.set_aside.read(), "reason") == {
        ("mistyped",): 1,
        ("bad_line",): 1,
    }


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "table_pages.parquet").mkdir()
    assert pages.stream_silver_upsert(spark, str(tmp_path)).isEmpty()
