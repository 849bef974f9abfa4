"""Test the bronze layer: parse-once ingestion, pre-shuffle filtering and edit-time pruning."""

from datetime import timedelta

import pytest

from pageloom.operators.extraction import rewind_checkpoints
from pageloom.plans import extraction
from pageloom.sources.scratch import materialize
from pageloom.sources.tables import read_table
from pageloom.stores.bronze import BronzeStore, parse_responses
from tests.builders import (
    CATALOG_SCHEMA,
    at,
    row_multiset,
    make_df,
    write_input_tables,
    response,
    result,
)
from tests.watching import final_plan, corrupt_files, stored_files, written_plans


def make_responses_df(spark, *rows):
    return make_df(spark, "query_responses", rows)


def max_rows_scanned(df):
    """Run the query and return the largest row count of any Parquet scan, before filters."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return max(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.mark.parametrize(
    "job",
    [
        extraction.scan_landed_pages,
        extraction.scan_tagged_pages,
        extraction.pages_after_checkpoint,
    ],
)
def test_job_parses_response_bodies_once(spark, samples, job):
    with written_plans() as plans:
        plans.append(final_plan(job(spark, str(samples / "sf0.001"))))
    (parse_plan,) = [plan for plan in plans if "query_responses" in plan]
    assert parse_plan.count("from_json(") == 1


def test_incremental_runs_parse_only_new_responses(spark, tmp_path):
    first = response("t", [result("a")])
    data_dir = write_input_tables(tmp_path / "in", query_responses=[first, first])
    out_dir = tmp_path / "out"
    extraction.scan_landed_pages(spark, data_dir, str(out_dir))
    write_input_tables(
        tmp_path / "in", query_responses=[first, response("t", [result("b")], fetch=2)]
    )
    extraction.scan_landed_pages(spark, data_dir, str(out_dir))
    stored = (
        BronzeStore(spark, f"{out_dir}/bronze").table.read().filter("kind = 'page'")
    )
    assert row_multiset(stored, "page_id", "written_in") == {("a", 1): 1, ("b", 2): 1}

    files_before = stored_files(out_dir)
    with written_plans() as plans:
        pages = extraction.scan_landed_pages(spark, data_dir, str(out_dir))
    assert row_multiset(pages, "page_id") == {("a",): 1, ("b",): 1}
    assert stored_files(out_dir) == files_before and not any(
        "from_json" in plan for plan in plans
    )


def test_late_response_releases_pending_pages_without_reading_others(spark, tmp_path):
    bronze = BronzeStore(spark, str(tmp_path))
    bronze.add(make_responses_df(spark, response("t", [result("second")], page_no=1)))
    bronze.add(make_responses_df(spark, response("u", [result("other")])))
    assert row_multiset(bronze.since().pages(), "page_id") == {("other",): 1}
    assert row_multiset(bronze.waiting()) == {("t", 1, 1): 1}

    corrupt_files(tmp_path.glob("data/_write=*002-*/_part=page/*.parquet"))
    bronze.add(make_responses_df(spark, response("t", [result("first")], more=True)))
    assert row_multiset(bronze.since(2).pages(), "page_id") == {
        ("first",): 1,
        ("second",): 1,
    }
    assert bronze.waiting().isEmpty()


def test_bodies_are_bloom_filtered_and_shuffled_once_without_broadcast(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", 0
    )
    tables = [("w", "t", "Roles"), ("v", "t", None), ("w", "huge", "LeetCode Problems")]
    catalog = materialize(make_df(session, CATALOG_SCHEMA, tables))
    rows = [
        response(table, [result(f"in {table}")])
        for table in ("t", "t", "huge", "stray")
    ]
    responses = read_table(
        session, write_input_tables(tmp_path, query_responses=rows), "query_responses"
    )

    with written_plans() as plans:
        pages = parse_responses(responses, catalog).pages(catalog)
    assert row_multiset(pages, "workbook_id", "page_id") == {
        ("w", "in t"): 1,
        ("v", "in t"): 1,
    }
    # The bodies are the plan's leftmost branch, so the lines before their Bloom filter are
    # exactly the operators downstream of it.
    downstream, body_filter = plans[0].split("might_contain(", 1)
    assert downstream.count("Exchange ") == 1 and "partial_first(body" in downstream
    assert "xxhash64(source_id" in body_filter.splitlines()[0]


def test_skips_row_groups_older_than_all_checkpoints(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("parquet.block.size", "1024")
    rows = [
        response(
            table, [result(f"{table}{n}", edited=n * 37 % size) for n in range(size)]
        )
        for table, size in {
            "ahead": 2000,
            "behind": 2000,
            "new": 100,
            "null": 100,
        }.items()
    ]
    checkpoints = [
        ("ahead", at(1990)),
        ("behind", at(1900)),
        ("null", None),
        ("idle", at(0)),
    ]
    rewound = rewind_checkpoints(
        make_df(session, "sync_checkpoints", checkpoints), timedelta(hours=1)
    )

    pages = parse_responses(
        make_responses_df(session, *rows), checkpoints=rewound
    ).changed_pages()
    expected = {("ahead",): 10, ("behind",): 100, ("new",): 100, ("null",): 100}
    assert row_multiset(pages, "table_id") == expected
    assert max_rows_scanned(pages) <= 600


def test_edit_time_lower_bound_is_pushed_down_to_scan(spark, samples):
    plan = final_plan(
        extraction.pages_after_checkpoint(spark, str(samples / "sf0.001"))
    )
    pushed = [part.split("]")[0] for part in plan.split("PushedFilters: [")[1:]]
    assert any(
        "Or(IsNull(edited_after),GreaterThan(last_edited_time," in filters
        for filters in pushed
    )
