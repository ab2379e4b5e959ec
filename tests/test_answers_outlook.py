"""Tests for failure precursors, host exclusions and report delays against hand-computed expected results."""

import pytest

from tests.logs import (
    CLASS_NOT_FOUND,
    EXECUTOR_ERROR,
    NOON,
    Attempt,
    at,
    entry,
    failure,
    stage_failure_entry,
    success,
    make_stack_trace,
)
from tests.support import to_table_rows


def warning(word: str, seconds: int) -> str:
    return entry(f"WARN Disk: {word} {seconds}", at(seconds=seconds))


def test_precursor_sequences_require_strict_order_and_min_lead_time(answer):
    first, second, successful, without_logs = [Attempt(app) for app in (1, 2, 3, 4)]
    end = at(minutes=2)
    lines = [
        *first.events(end=end),
        *second.events(end=end),
        *without_logs.events(),
        *successful.successful_events(end=end),
    ]
    records = [
        first.section(
            1,
            warning("slow", 0),
            warning("gone", 60),
            warning("late", 61),
            warning("slow", 50),
        ),
        first.section(2, warning("full", 20), warning("tied", 0)),
        second.section(
            1,
            *map(
                warning, ["slow", "tied", "full", "gone", "late"], [10, 10, 30, 40, 41]
            ),
        ),
        successful.section(
            1, warning("full", 0), warning("slow", 5), warning("gone", 6)
        ),
    ]
    precursors = answer("failure_precursors", lines, records, {"min_failures": 2})
    stats_by_sequence = {
        " ".join(template.split()[2] for template in sequence.split("\n")): stats
        for sequence, *stats in precursors
    }
    assert set(stats_by_sequence) == {
        *["slow", "tied", "full", "gone", "full gone"],
        *[
            f"{prefix} {suffix}"
            for prefix in ("slow", "tied")
            for suffix in ("full", "gone", "full gone")
        ],
    }
    assert stats_by_sequence["slow gone"] == [3, 2, round(2 / 3, 6), 70_000]
    assert stats_by_sequence["slow full"] == [2, 2, 1, 95_000]
    assert (
        answer(
            "failure_precursors",
            lines,
            records,
            {"min_failures": 2, "min_share": "0.67"},
        )
        == []
    )


def make_executor_logs(
    blamed_hours: list[float], innocent_hours: list[float] = ()
) -> tuple[list[str], list[str]]:
    """Build logs for one executor per end time, each allocated on the same host one hour before it ends."""
    lines, records = [], []
    for app, hours in enumerate([*blamed_hours, *innocent_hours]):
        attempt = Attempt(app)
        lines += [
            attempt.allocation(2, "n1", at(hours=hours - 1)),
            attempt.release(2, at(hours=hours)),
        ]
        records += [attempt.section(1, stage_failure_entry(attempt.blame(2)))] * (
            app < len(blamed_hours)
        )
    return lines, records


def test_host_failures_count_within_lookback_window_and_since_last_exclusion(answer):
    logs = make_executor_logs(
        [0, 73, 145, 150, 193, 194, 300, 300, 300], innocent_hours=[146, 147, 194]
    )
    assert answer("host_exclusion_backtest", *logs) == [
        ("n1", at(hours=145), at(hours=193), 2, 3, 2),
        ("n1", at(hours=194), at(hours=242), 2, 0, 0),
        ("n1", at(hours=300), at(hours=348), 3, 0, 0),
    ]


@pytest.mark.parametrize(
    "strikes, starts", [(1, range(0, 40, 2)), (3, range(2, 40, 4))]
)
def test_sustained_host_failures_trigger_repeated_exclusions(answer, strikes, starts):
    options = {"strikes": strikes, "rest_hours": 2}
    exclusions = answer(
        "host_exclusion_backtest", *make_executor_logs(list(range(40))), options
    )
    assert [(row[1], row[3]) for row in exclusions] == [
        (at(hours=hours), strikes) for hours in starts
    ]


def test_diagnosis_is_final_at_last_change_even_if_it_reverts(answer):
    revised, reverted, early, retracted = [Attempt(app) for app in (1, 2, 3, 4)]
    filler_entry = entry("INFO A: one more line")
    lines = to_table_rows(
        [*revised.events(), *reverted.events()[1:], *retracted.events()],
        1,
        at(minutes=2),
    )
    lines += to_table_rows([reverted.activation()], 50, at(minutes=4)) + to_table_rows(
        early.events(), 60, NOON
    )
    arrivals = [
        (at(minutes=3), revised.section(3)),
        (at(minutes=5), revised.section(1, stage_failure_entry(revised.blame(2)))),
        (at(minutes=7), revised.section(2, make_stack_trace(EXECUTOR_ERROR, "a.B"))),
        (
            at(minutes=9),
            revised.section(2, make_stack_trace(EXECUTOR_ERROR, "a.B"), filler_entry),
        ),
        (at(minutes=1), reverted.section(1)),
        (at(minutes=3), reverted.section(1, failure(CLASS_NOT_FOUND))),
        (at(minutes=5), reverted.section(1, success(), filler_entry)),
        (
            at(minutes=6),
            reverted.section(1, failure(CLASS_NOT_FOUND), filler_entry, filler_entry),
        ),
        (at(microseconds=1), early.section(1)),
        (at(minutes=3), retracted.section(2)),
        (at(minutes=4), retracted.section(1, success())),
    ]
    records = [
        (record_id, "test.log", *arrival) for record_id, arrival in enumerate(arrivals)
    ]
    assert answer("report_delays", rm_log=lines, container_records=records) == [
        (1, 1, at(minutes=2), at(minutes=3), at(minutes=7), 3, 360_000),
        (2, 1, at(minutes=4), at(minutes=4), at(minutes=6), 1, 300_000),
        (3, 1, NOON, at(microseconds=1), at(microseconds=1), 1, -60_000),
    ]


def test_report_delays_prune_logs_of_non_failed_attempts(answer, recorded_checkpoints):
    failed, successful = Attempt(1), Attempt(2)
    records = [
        failed.section(1),
        *[successful.section(container_no) for container_no in range(1, 100)],
    ]
    delays = answer(
        "report_delays", [*failed.events(), *successful.successful_events()], records
    )
    assert delays == [(1, 1, NOON, NOON, NOON, 1, -60_000)]
    assert max(df.count() for df in recorded_checkpoints) < 10


def test_report_delays_ignore_duplicates_and_rows_missing_text_or_arrival_time(answer):
    duplicated, without_arrival_time, without_logs = [Attempt(app) for app in (1, 2, 3)]
    lines = [
        *duplicated.events(),
        *without_arrival_time.events(),
        *without_logs.events(),
        None,
        "",
    ] * 2
    driver = duplicated.section(1, stage_failure_entry(duplicated.blame(2)))
    executor = duplicated.section(2, make_stack_trace(EXECUTOR_ERROR, "a.B"))
    arrivals = [
        *[(at(minutes=minutes), driver) for minutes in (6, 2, 2)],
        *[(at(minutes=minutes), executor) for minutes in (7, 3, 3)],
        (None, driver),
        (None, duplicated.section(0, success())),
        (None, without_arrival_time.section(1)),
        (at(minutes=1), Attempt(4).section(1)),
        (at(minutes=1), None),
        (at(minutes=1), ""),
    ]
    records = [
        (record_id, "test.log", *arrival) for record_id, arrival in enumerate(arrivals)
    ]
    assert answer("report_delays", lines, container_records=records * 2) == [
        (1, 1, NOON, at(minutes=2), at(minutes=3), 2, 120_000)
    ]


def test_report_delays_track_only_blamed_containers_as_executors(
    answer, recorded_checkpoints
):
    attempt = Attempt()
    executors = [
        attempt.section(
            container_no, make_stack_trace(EXECUTOR_ERROR, f"a.B{container_no}")
        )
        for container_no in range(2, 100)
    ]
    records = to_table_rows(
        [attempt.section(1, stage_failure_entry(attempt.blame(7)))]
    ) + to_table_rows(executors, 2, at(minutes=3))
    assert answer("report_delays", attempt.events(), container_records=records) == [
        (1, 1, NOON, NOON, at(minutes=3), 2, 120_000)
    ]
    sliced_dfs = [df for df in recorded_checkpoints if "_slice" in df.columns]
    assert sliced_dfs and all(df.count() < 10 for df in sliced_dfs)
    assert not any("stage_message" in df.schema.simpleString() for df in sliced_dfs)
