"""Test listing validation, page extraction and checkpoint advancement."""

from datetime import timedelta

from pageloom.operators import extraction, listings
from pageloom.plans.extraction import (
    advance_checkpoints,
    extract_changed_pages,
    quarantine_responses,
)
from pageloom.sources.versioned import VersionedTable
from pageloom.stores.bronze import parse_responses
from tests.builders import (
    at,
    row_multiset,
    make_df,
    write_input_tables,
    response,
    result,
    title,
    block_tree,
    workbook,
)


def test_listing_accepts_responses_until_first_failed_or_missing_one(spark):
    responses = [
        *(response("whole", [], n, more=n < 2) for n in (2, 0, 1, 1)),
        *(
            response("throttled", [], n, more=n < 2, status=s)
            for n, s in enumerate([200, 429, 200])
        ),
        *(response("gap", [], n, more=n < 3) for n in (0, 1, 3)),
        response("headless", [], 1),
        response("unanswered", None, status=None),
        response("unfinished", [], more=True),
    ]
    listings_df = listings.build_listings(make_df(spark, "query_responses", responses))
    assert set(
        row_multiset(
            listings_df, "source_id", "responses", "accepted_responses", "complete"
        )
    ) == {
        ("whole", 3, 3, True),
        ("throttled", 3, 1, False),
        ("gap", 3, 2, False),
        ("headless", 1, 0, False),
        ("unanswered", 1, 0, False),
        ("unfinished", 1, 1, False),
    }


def test_reads_all_responses_of_paginated_listing(spark):
    rows = [
        response("t", [result(f"{n}-{k}") for k in range(size)], n, more=n < 2)
        for n, size in enumerate([100, 100, 5])
    ]
    responses_df = make_df(spark, "query_responses", rows)
    assert parse_responses(responses_df).pages().count() == 205


def test_checkpoint_filter_is_exclusive_without_overlap(spark):
    rows = [
        ("before", at(1), at(2)),
        ("at", at(2), at(2)),
        ("after", at(3), at(2)),
        ("new", at(0), None),
    ]
    pages_df = make_df(
        spark, "id string, last_edited_time timestamp, edited_after timestamp", rows
    )
    strict_df = extraction.filter_past_checkpoint(pages_df)
    assert set(row_multiset(strict_df, "id")) == {("after",), ("new",)}
    rewound_df = extraction.rewind_checkpoints(pages_df, timedelta(minutes=5))
    overlapping_df = extraction.filter_past_checkpoint(rewound_df)
    assert set(row_multiset(overlapping_df, "id")) == {("at",), ("after",), ("new",)}


def write_two_table_inputs(data_dir):
    return write_input_tables(
        data_dir,
        workbooks=[workbook("w")],
        block_responses=block_tree("w", {"whole": "Roles", "broken": "People"}),
        query_responses=[
            response(
                "whole",
                [result("old", edited=1), result("new", {"Title": title("é")}, 5)],
            ),
            response("broken", [result("p", edited=9), {"id": "bare"}], more=True),
            response("broken", {"code": "rate_limited"}, 1, status=429),
        ],
        sync_checkpoints=[("whole", at(2)), ("broken", at(2))],
    )


def test_extraction_stores_properties_and_reports_incomplete_listings(spark, tmp_path):
    extract_changed_pages(spark, write_two_table_inputs(tmp_path / "in"), str(tmp_path))
    changed_df = VersionedTable(spark, f"{tmp_path}/changed_pages").read()
    new_title = (
        '{"Title":{"id":"p","type":"title","title":[{"type":"text","plain_text":"é"}]}}'
    )
    assert set(row_multiset(changed_df, "page_id", "properties")) == {
        ("p", "{}"),
        ("new", new_title),
    }
    incomplete_df = VersionedTable(spark, f"{tmp_path}/incomplete_listings").read()
    assert row_multiset(incomplete_df, "source_id") == {("broken",): 1}


def test_incomplete_listing_blocks_its_checkpoint_and_rerun_is_idempotent(
    spark, tmp_path, caplog
):
    data_dir = write_two_table_inputs(tmp_path / "in")
    first_run_df = advance_checkpoints(spark, data_dir, str(tmp_path))
    assert set(row_multiset(first_run_df)) == {
        ("whole", at(2), at(5), False),
        ("broken", at(2), at(2), True),
    }
    assert "1 tables are held back" in caplog.text
    second_run_df = advance_checkpoints(spark, data_dir, str(tmp_path))
    assert set(row_multiset(second_run_df)) == {
        ("whole", at(5), at(5), False),
        ("broken", at(2), at(2), True),
    }


def test_quarantine_stores_raw_bodies_separately_from_accepted_responses(
    spark, tmp_path
):
    report_df = quarantine_responses(
        spark, write_two_table_inputs(tmp_path / "in"), str(tmp_path)
    )
    assert set(row_multiset(report_df, "page_no", "pos", "reason", "error_code")) == {
        (0, 1, "incomplete_page", None),
        (1, -1, "http_error", "rate_limited"),
    }
    quarantine_df = VersionedTable(spark, f"{tmp_path}/quarantine").read()
    assert ('{"code": "rate_limited"}',) in row_multiset(quarantine_df, "body")
    accepted_df = VersionedTable(spark, f"{tmp_path}/accepted_responses").read()
    assert row_multiset(accepted_df, "origin") == {("query",): 2, ("block",): 4}
