"""Test that sketch-based queries stay within their error bounds of the exact results."""

import math

import pytest

from logtriage.analytics import bugs, rates, reach
from logtriage.plans.traces.queries import (
    estimate_affected_applications,
    estimate_frequent_frames,
)
from logtriage.plans.trends.queries import estimate_time_to_failure
from tests.support import collect_sorted_rows, run_reference_sql


def assert_frequent(estimates: dict, exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    assert {
        name for name, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimates)
    for name, count in estimates.items():
        assert exact_counts[name] >= 0.004 * total
        assert abs(count - exact_counts[name]) <= 0.001 * total


def assert_quantiles(estimates, sorted_values: list[int]) -> None:
    for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        min_rank = math.floor((q - 0.005) * len(sorted_values))
        max_rank = math.ceil((q + 0.005) * len(sorted_values))
        assert estimate in sorted_values[max(min_rank - 1, 0) : max_rank]


def test_frequent_frames(spark, any_folder):
    exact_counts = dict(run_reference_sql("frame_occurrences", any_folder).fetchall())
    assert_frequent(
        dict(collect_sorted_rows(estimate_frequent_frames(spark, any_folder))),
        exact_counts,
    )


def test_frequent_frames_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = """CASE WHEN id % 200 = 0 THEN 'just.Enough' WHEN id % 260 = 1 THEN 'too.Rare'
                   WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END"""
    blocks_df = spark.range(300_000).selectExpr(
        f"{name_expr} AS name", "concat(' at ', name, '(') AS block_text"
    )
    estimates = dict(collect_sorted_rows(bugs.find_frequent_frames(blocks_df)))
    assert set(estimates) == {"hot", "just.Enough"}
    assert_frequent(
        estimates, dict(collect_sorted_rows(blocks_df.groupBy("name").count()))
    )


def test_affected_applications(spark, any_folder):
    exact = {
        tuple(key): count
        for *key, count in run_reference_sql(
            "affected_applications", any_folder
        ).fetchall()
    }
    estimates = {
        tuple(key): count
        for *key, count in collect_sorted_rows(
            estimate_affected_applications(spark, any_folder)
        )
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_daily_sketches_have_bounded_size_and_count_distinct_applications(spark):
    sections_df = spark.range(200_000).selectExpr(
        "1L AS cluster_ts",
        "int(id % 150000) AS app_id",
        "TIMESTAMP_NTZ '2025-03-01 23:30:00' + make_dt_interval(int(id DIV 100000)) AS arrived_at",
        r"'ERROR Executor\na.B' AS log_text",
    )
    sketches_df = reach.build_daily_sketches(sections_df)
    assert all(
        size < 17_000
        for (size,) in collect_sorted_rows(sketches_df.selectExpr("length(sketch)"))
    )
    estimates = dict(
        collect_sorted_rows(
            reach.affected_applications(sketches_df), "period", "applications"
        )
    )
    assert estimates == pytest.approx(
        {"2025-03-01": 100_000, "2025-03-02": 100_000, "all": 150_000}, rel=0.05
    )


def test_time_to_failure(spark, any_folder):
    exact = dict(run_reference_sql("failure_durations", any_folder).fetchall())
    rows = collect_sorted_rows(estimate_time_to_failure(spark, any_folder))
    assert dict(row[:2] for row in rows) == {
        category: len(durations) for category, durations in exact.items()
    }
    for category, _, *estimates in rows:
        assert_quantiles(estimates, exact[category])


def test_time_to_failure_when_input_exceeds_sketch_capacity(spark):
    attempts_df = spark.range(200_000).selectExpr(
        "1 AS cluster_ts", "id AS app_id", "1 AS attempt"
    )
    history_df = attempts_df.selectExpr(
        "*", "'failed' AS status", "app_id * app_id AS duration_ms"
    )
    ((_, _, *estimates),) = collect_sorted_rows(
        rates.compute_time_to_failure(
            history_df, attempts_df.selectExpr("*", "3 AS category")
        )
    )
    assert_quantiles(estimates, [n * n for n in range(200_000)])
