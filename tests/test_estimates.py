"""Test sketch error bounds and model accuracy on held-out pages."""

from math import ceil, floor, isfinite
from random import Random
from statistics import mean

import pytest

from pageloom.plans.links import approx_popular_link_targets
from pageloom.plans.predictions import estimate_market_base, predict_interview_outcome
from pageloom.plans.profiles import approx_column_cardinality, approx_landing_delay
from tests.awkward_tables import write_edge_case_tables
from tests.builders import (
    at,
    row_multiset,
    write_input_tables,
    links,
    number,
    page,
    select,
    title,
)
from tests.duck import run_statement


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, spark, samples, tmp_path):
    if request.param == "sample":
        return str(samples / "sf0.1")
    return write_edge_case_tables(tmp_path, seed=3)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = {
        row[:3]: row[3]
        for row in row_multiset(run_statement("exact_column_cardinality", data_dir))
    }
    estimates = {
        row[:3]: row[3]
        for row in row_multiset(approx_column_cardinality(spark, data_dir))
    }
    assert estimates == pytest.approx(exact, rel=0.05)


def test_delay_percentiles_are_within_one_percent_rank_error(spark, data_dir):
    exact = dict(row_multiset(run_statement("sorted_landing_delays", data_dir)).keys())
    rows = approx_landing_delay(spark, data_dir).collect()
    assert {row.table_name: row.edits for row in rows} == {
        name: len(delays) for name, delays in exact.items()
    }
    for name, edits, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = max(floor((quantile - 0.01) * edits), 1)
            high = ceil((quantile + 0.01) * edits)
            assert exact[name][low - 1] <= estimate <= exact[name][min(high, edits) - 1]


def assert_heavy_hitters_found(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in row_multiset(run_statement("exact_link_counts", data_dir))
    }
    estimates = {
        row[:2]: row[2:]
        for row in row_multiset(approx_popular_link_targets(spark, data_dir))
    }
    assert set(estimates) >= {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    }
    for key, (estimate, total) in estimates.items():
        assert exact[key] == (pytest.approx(estimate, abs=0.005 * total), total)
        assert exact[key][0] >= 0.005 * total


def test_finds_popular_link_targets(spark, data_dir):
    assert_heavy_hitters_found(spark, data_dir)


def test_finds_target_at_threshold_when_ids_exceed_sketch_capacity(spark, tmp_path):
    ids = ["popular"] * 600 + ["minor"] * 290 + [f"rare{n}" for n in range(59_110)]
    Random(1).shuffle(ids)
    roles = [
        page("Roles", str(n), {"Company": links(*ids[n::2400])}) for n in range(2400)
    ]
    declared_columns = [("Roles", "Company", "relation", "Companies", False)]
    assert_heavy_hitters_found(
        spark,
        write_input_tables(
            tmp_path, table_pages=roles, entity_columns=declared_columns
        ),
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_pay_estimates_beat_mean_baseline_on_held_out_roles(spark, samples, scale):
    rows = estimate_market_base(spark, str(samples / scale)).collect()
    market_pay = run_statement("role_market_pay", samples / scale).to_pylist()
    base_by_role = {row["role_id"]: row["market_base"] for row in market_pay}
    assert {
        row.role_id: row.known_base for row in rows if row.known_base
    } == pytest.approx(base_by_role)
    assert all(isfinite(row.estimated_base) and row.estimated_base > 0 for row in rows)

    baseline = mean(row.known_base for row in rows if row.data_split == "train")
    held_out = [row for row in rows if row.data_split == "test"]
    mae = mean(abs(row.estimated_base - row.known_base) for row in held_out)
    assert mae <= 0.7 * mean(abs(baseline - row.known_base) for row in held_out)


def test_pay_model_learns_from_high_cardinality_city_feature(spark, tmp_path):
    rng, pages = Random(1), []
    for city in range(2000):
        pages.append(page("Locations", f"l{city}", {"City": title(f"City {city}")}))
        pay = {"Market Base": number(rng.uniform(50_000, 200_000))}
        pages.append(page("Market Compensation", f"m{city}", pay))
        columns = {
            "Location": links(f"l{city}"),
            "Market Compensation": links(f"m{city}"),
        }
        pages += [page("Roles", f"r{city}-{n}", columns) for n in range(6)]
        pages[-1]["created_time"] = at(2000)
    rows = estimate_market_base(
        spark, write_input_tables(tmp_path, table_pages=pages)
    ).collect()
    baseline = mean(row.known_base for row in rows if row.data_split == "train")
    held_out = [row for row in rows if row.data_split == "test"]
    mae = mean(abs(row.estimated_base - row.known_base) for row in held_out)
    assert len(held_out) == 2000
    assert mae <= 0.7 * mean(abs(baseline - row.known_base) for row in held_out)


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.6), ("sf0.1", 0.7)])
def test_interview_model_meets_minimum_auc_on_held_out_data(
    spark, samples, scale, least_area
):
    rows = predict_interview_outcome(spark, str(samples / scale)).collect()
    assert all(0 <= row.pass_probability <= 1 for row in rows)
    held_out = [row for row in rows if row.data_split == "test"]
    passed = [row.pass_probability for row in held_out if row.passed]
    failed = [row.pass_probability for row in held_out if not row.passed]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in passed for neg in failed
    )
    assert u_statistic / (len(passed) * len(failed)) >= least_area


def test_models_handle_edge_case_pages(spark, tmp_path):
    data_dir = write_edge_case_tables(tmp_path, seed=3)
    pay = row_multiset(estimate_market_base(spark, data_dir), "estimated_base")
    assert pay.total() == 8 and all(isfinite(value) and value > 0 for (value,) in pay)
    probabilities = row_multiset(
        predict_interview_outcome(spark, data_dir), "pass_probability"
    )
    assert probabilities.total() == 8 and all(
        0 <= value <= 1 for (value,) in probabilities
    )


@pytest.mark.parametrize(
    ("test_from", "split", "pay", "chance"),
    [
        ("2025-01-01T00:00:00Z", "train", 90.0, 1.0),
        ("2024-03-01T00:00:00Z", "test", None, None),
    ],
)
def test_models_fit_one_training_row_and_predict_null_without_any(
    spark, tmp_path, test_from, split, pay, chance
):
    pages = [
        page("Market Compensation", "quote", {"Market Base": number(90)}),
        page("Roles", "paid", {"Market Compensation": links("quote")}),
        page("Roles", "unseen", {"Title": title("Novel")}),
        page("Interviews", "held", {"Outcome": select("Passed")}),
        page("Interviews", "planned", None),
    ]
    data_dir = write_input_tables(tmp_path, table_pages=pages)
    estimates = row_multiset(
        estimate_market_base(spark, data_dir, test_from), "data_split", "estimated_base"
    )
    assert set(estimates) == {(split, pay), ("unlabeled", pay)}
    predictions_df = predict_interview_outcome(spark, data_dir, test_from)
    assert set(row_multiset(predictions_df, "data_split", "pass_probability")) == {
        (split, chance),
        ("unlabeled", chance),
    }
