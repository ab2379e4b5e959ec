"""Tests for attempt history, report gap and failure drill-down queries against hand-computed expected results."""

import hashlib

from tests.logs import (
    NOON,
    Attempt,
    at,
    entry,
    app_name_entry,
    format_rm_time,
    stage_failure_entry,
    success,
)
from tests.support import to_table_rows

A, B, C = Attempt(1), Attempt(2), Attempt(3)
INVALID_TIMESTAMP = "2025-02-30 00:00:00,000"


def test_history_uses_earliest_valid_timestamps_and_min_names(answer):
    lines = [
        *A.successful_events(user="zoe"),
        A.activation("Zed", queue="z"),
        A.exit(1),
        A.start(INVALID_TIMESTAMP),
    ]
    lines += [
        A.end("KILLED", at(milliseconds=5)),
        *B.successful_events(end=at(minutes=-1))[1:],
        C.end(),
    ]
    assert answer("attempt_history", [*lines, Attempt(4).activation()]) == [
        (1, 1, "Zed", "default", "failed", NOON, at(milliseconds=5), 5),
        (2, 1, None, None, "succeeded", NOON, at(minutes=-1), None),
        (3, 1, None, None, "open", None, at(minutes=1), None),
    ]


def test_container_span_ends_at_release_or_falls_back_to_attempt_end(answer):
    lines = [
        A.allocation(1, "b"),
        A.allocation(1, "a"),
        A.allocation(1, "0", at(seconds=1)),
        A.release(1),
        A.end(),
    ]
    lines += [A.allocation(2, "c", memory=2**31), A.release(2, at(milliseconds=-1))]
    lines += [
        A.allocation(3, "d", at(minutes=2)),
        A.allocation(4, time=INVALID_TIMESTAMP),
    ]
    assert answer("container_spans", lines) == [
        (1, 1, 1, "a", 1024, NOON, NOON),
        (1, 1, 2, "c", None, NOON, at(minutes=1)),
        (1, 1, 3, "d", 1024, at(minutes=2), None),
    ]


def test_dwell_time_starts_at_latest_other_transition_into_state(answer):
    lines = [
        *[A.change("X", "Y")] * 2,
        A.change("X", "Y", at(seconds=1)),
        A.change("Y", "Z", at(seconds=4)),
    ]
    lines += [
        B.change("X", "Y"),
        B.change("Y", "Z"),
        C.change("Y", "Z"),
        C.change("S", "S"),
    ]
    assert answer("state_dwell_times", lines) == [
        ("S", "S", 1, 0, None, None),
        ("X", "Y", 3, 0, None, None),
        ("Y", "Z", 3, 2, 1500.0, 3000),
    ]


def test_line_is_late_only_if_delay_exceeds_ten_minutes(answer):
    on_time = format_rm_time(at(minutes=-10))
    late = format_rm_time(at(minutes=-10, milliseconds=-1))
    rows = to_table_rows(
        [
            late,
            on_time,
            None,
            " \t\r",
            "noise",
            A.start(INVALID_TIMESTAMP),
            f"{A.start()} {A.end()}",
        ]
    )
    assert answer("rm_log_quality", rm_log=rows + rows[:1]) == [
        ("test.log", 8, 1, 2, 2, 2, 2)
    ]


def test_report_gaps_list_all_reasons_in_order(answer):
    lines = [
        *A.events(),
        *B.events(),
        *C.successful_events(),
        Attempt(4).exit(1),
        Attempt(6).start(),
    ]
    records = [
        A.section(1),
        B.section(1, success()),
        C.section(1),
        Attempt(5).section(1),
    ]
    assert answer("report_gaps", lines, records) == [
        (2, 1, "driver_succeeded"),
        (3, 1, "rm_succeeded"),
        (4, 1, "no_start,no_allocation,no_end,no_user,no_logs"),
        (5, 1, "no_start,no_allocation,no_end,no_exit,no_user"),
    ]


def test_timeline_breaks_timestamp_ties_by_kind_container_and_entry(answer):
    records = [
        A.section(2, entry("WARN L: c"), entry("ERROR L: early", at(seconds=-1)))
    ]
    records.append(B.section(1, entry("WARN L: x")))
    records.append(
        A.section(1, entry("FATAL L: b"), entry("INFO L: no"), entry("WARN L: a"))
    )
    assert [
        row[2:]
        for row in answer(
            "attempt_timeline", A.events(end=NOON) + B.successful_events(), records
        )
    ] == [
        (1, at(seconds=-1), "logged", 2, "early"),
        (2, NOON, "allocated", 1, "n1.example.org"),
        (3, NOON, "launched", None, None),
        (4, NOON, "logged", 1, "b"),
        (5, NOON, "logged", 1, "a"),
        (6, NOON, "logged", 2, "c"),
        (7, NOON, "ended", None, None),
    ]


def test_first_error_breaks_ties_by_lowest_container_number(answer):
    records = [
        A.section(
            1, stage_failure_entry(A.blame(3)), entry("ERROR L: later", at(seconds=1))
        )
    ]
    records += [
        A.section(2, entry("FATAL L: z"), entry("ERROR L: a")),
        A.section(3, entry("ERROR L: b")),
    ]
    records += [
        B.section(1, entry("ERROR L: own")),
        C.section(1, entry("ERROR L: survived"), success()),
    ]
    assert answer("first_failing_container", records=records) == [
        (1, 1, 2, NOON, "z", 3, False),
        (2, 1, 1, NOON, "own", 1, None),
    ]


def test_last_good_run_must_end_strictly_before_launch(answer):
    known_warning = entry("WARN L: known 1")
    new_warning = entry("WARN L: new 1")
    failed = Attempt(4)
    lines = [
        *A.successful_events(end=at(hours=-1)),
        *B.successful_events(end=at(hours=-1)),
    ]
    lines += [*C.successful_events(end=NOON), *failed.events()]
    records = [
        A.section(1, app_name_entry(), new_warning),
        B.section(1, app_name_entry()),
        B.section(2, known_warning),
        C.section(1, app_name_entry(), new_warning),
    ]
    records += [
        failed.section(1, app_name_entry(), known_warning, new_warning),
        failed.section(2, new_warning),
    ]
    assert answer("last_good_run_diff", lines, records) == [
        (4, 1, "WARN L: new <*>", 2, 2, 1)
    ]


def test_rerun_overwrites_stored_report(answer, tmp_path):
    options = {"output_dir": str(tmp_path / "out")}
    answer("failure_report", A.events(), [A.section(1)], options)
    assert [
        row[0] for row in answer("failure_report", B.events(), [B.section(1)], options)
    ] == [2]


def test_diagnoses_for_narrow_app_range_include_both_bounds(answer):
    records = [Attempt(app).section(1) for app in range(1, 6)]
    assert [
        row[0]
        for row in answer(
            "attempt_diagnoses", [], records, {"first_app": 2, "last_app": 4}
        )
    ] == [2, 3, 4]


def test_label_agreement_uses_latest_valid_label(answer):
    labels = [
        (A.id, 3, None),
        (A.id, 9, NOON),
        (A.id, 10, at(days=1)),
        (B.id, 9, NOON),
        (B.id, 3, NOON),
    ]
    labels += [(f" {C.id}", 1, NOON), (C.id, 9, None), (Attempt(9).id, 1, NOON)]
    records = [A.section(1), B.section(1), C.section(1)]
    label_rows = [(n, *label) for n, label in enumerate(labels)]
    assert answer(
        "rule_label_agreement", records=records, triage_labels=label_rows
    ) == [
        (5, 3, 9, 1, 0.333333, False),
        (5, 9, 9, 2, 0.666667, True),
    ]


def test_review_sample_selects_ten_unlabeled_attempts_with_lowest_hashes(answer):
    attempts = [Attempt(app) for app in range(1, 14)]
    expected = sorted(
        attempts[1:],
        key=lambda attempt: hashlib.md5(
            "_".join(map(str, attempt.key)).encode()
        ).hexdigest(),
    )[:10]
    sample = answer(
        "review_sample",
        records=[attempt.section(1) for attempt in attempts],
        triage_labels=[(1, A.id, 2, None)],
    )
    assert sample == [
        (5, draw_no, attempt.app, 1, 9, "ErrorDriver", 12)
        for draw_no, attempt in enumerate(expected, start=1)
    ]


def test_diagnosis_is_superseded_if_another_stage_failed_last(answer):
    first = stage_failure_entry()
    last = stage_failure_entry(A.blame(4), stage=5, line=60)
    records = [
        A.section(1, first, first, last),
        B.section(1, first, last, first),
        C.section(1, first, last, success()),
    ]
    assert answer("superseded_stage_failures", records=records) == [
        (1, 1, 3, 2, 40, 5, 60, 4)
    ]
