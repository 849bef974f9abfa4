"""Tests for physical plan properties that determine whether a job scales."""

from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from pageloom.operators.joins import skew_join
from pageloom.operators.versions import keep_latest
from pageloom.plans import discovery, extraction, gold, reports, silver, warehouse
from pageloom.sources.tables import stream_table
from pageloom.streaming.runner import run_stream
from tests.watching import final_plan, written_plans


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key.

    Its session disables broadcast joins and lowers the skew thresholds to simulate a large table.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    return session.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS key",
        "id % 7 AS version",
        "sha1(string(id)) AS payload",
    )


def test_version_deduplication_splits_skewed_partition(skewed):
    assert "skew=true" in final_plan(keep_latest(skewed, ["key"], "version"))


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(skewed):
    def get_plan(join_fn):
        joined_df = join_fn(skewed, skewed.groupBy("key").count(), "key")
        return final_plan(
            joined_df.groupBy("key").agg(F.max("payload"), F.max("count"))
        )

    assert "skew=true" not in get_plan(
        lambda left_df, right_df, key: left_df.join(right_df, key)
    )
    assert "skew=true" in get_plan(skew_join)


def test_page_filter_and_window_limit_are_pushed_below_shuffle(spark, samples):
    plan = final_plan(silver.silver_action_items(spark, str(samples / "sf0.001")))
    _, below_shuffle = plan.split("Exchange ")
    assert "EqualTo(table_name,Action Items)" in below_shuffle
    assert "WindowGroupLimit" in below_shuffle
    assert "from_json" not in below_shuffle and "landed_at" not in below_shuffle


@pytest.mark.parametrize(
    "job",
    [
        silver.named_action_items,
        silver.recover_dropped_text,
        reports.action_items_by_assigner,
    ],
)
def test_filters_on_parsed_values_do_not_reparse_json(spark, samples, job):
    assert final_plan(job(spark, str(samples / "sf0.001"))).count("from_json(") == 1


def is_parsed_after(plan, operator):
    """Return whether the plan has ``from_json`` nodes and all have ``operator`` as a descendant."""
    lines = [(len(line) - len(line.lstrip(" :+-")), line) for line in plan.splitlines()]
    parse_indices = [i for i, (_, line) in enumerate(lines) if "from_json(" in line]
    subtrees = (
        takewhile(lambda entry, i=i: entry[0] > lines[i][0], lines[i + 1 :])
        for i in parse_indices
    )
    return bool(parse_indices) and all(
        any(operator in line for _, line in subtree) for subtree in subtrees
    )


@pytest.mark.parametrize(
    "job", [extraction.scan_tagged_pages, discovery.sub_pages_with_content]
)
def test_responses_are_filtered_by_semi_join_before_parsing(spark, samples, job):
    with written_plans() as plans:
        plans.append(final_plan(job(spark, str(samples / "sf0.001"))))
    response_plans = [plan for plan in plans if "_responses.parquet" in plan]
    assert response_plans and all(
        is_parsed_after(plan, "LeftSemi") for plan in response_plans
    )


def test_schema_inference_parses_export_lines_once(spark, samples):
    plan = final_plan(warehouse.infer_export_schema(spark, str(samples / "sf0.001")))
    assert plan.count("from_json(") == 1


def test_gold_entity_scans_use_partition_pruning(spark, samples):
    plan = final_plan(gold.gold_interviews(spark, str(samples / "sf0.001")))
    assert "FileScan" in plan and "PartitionFilters: []" not in plan


def test_no_shuffle_after_roles_are_exploded(spark, samples):
    plan = final_plan(gold.gold_roles(spark, str(samples / "sf0.001")))
    final_stage = plan[: plan.index("Exchange")]
    assert final_stage.count("Generate ") == 13
    assert "Join" not in final_stage
    assert plan.count("Join ") == 2


def test_micro_batches_use_adaptive_query_execution(spark, samples, tmp_path):
    plans = []
    pages_df = stream_table(spark, str(samples / "sf0.001"), "table_pages")
    run_stream(
        pages_df,
        str(tmp_path),
        lambda batch_df, _: plans.append(final_plan(batch_df.distinct())),
    )
    assert "AdaptiveSparkPlan" in plans[0]
