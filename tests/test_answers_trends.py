"""Tests for the rate and trend queries against hand-computed expected results.

A log with no diagnostic signals is classified as category 9, and one with only a stage failure as category 8.
"""

from tests.logs import (
    APP_MASTER_ERROR,
    NOON,
    Attempt,
    at,
    failure,
    app_name_entry,
    stage_failure_entry,
    make_stack_trace,
)

A, B, C = Attempt(1), Attempt(2), Attempt(3)


def test_rolling_weekly_total_includes_six_preceding_days(answer):
    end_times = [NOON, at(days=6), at(days=6, hours=12)]
    lines = [
        line
        for app, end in enumerate(end_times)
        for line in Attempt(app).events(end=end)
    ]
    assert answer(
        "daily_failure_trend",
        [*lines, *C.events(), *Attempt(4).successful_events()],
        [C.section(1)],
    ) == [
        (NOON.date(), 0, 1, 0.333333, 1),
        (NOON.date(), 9, 1, 0.333333, 1),
        (at(days=6).date(), 0, 1, 1.0, 2),
        (at(days=7).date(), 0, 1, 1.0, 2),
    ]


def test_spike_requires_three_failures_and_over_a_sixth_of_preceding_day_total(answer):
    end_times = (
        [at(minutes=59)] * 18
        + [at(hours=24)] * 3
        + [at(hours=25)] * 3
        + [at(hours=50)] * 2
    )
    lines = [
        line
        for app, end in enumerate(end_times)
        for line in Attempt(app).events(end=end)
    ]
    spikes = answer(
        "failure_spikes",
        lines,
        [Attempt(app).section(1) for app in range(len(end_times))],
    )
    assert [row[1:] for row in spikes] == [
        (NOON, 18, 0, True),
        (at(hours=24), 3, 18, False),
        (at(hours=25), 3, 3, True),
        (at(hours=50), 2, 0, False),
    ]


def test_streaks_span_applications_and_break_ties_by_attempt_key(answer):
    lines = [
        *A.events(),
        *B.events(end=at(minutes=3)),
        *C.successful_events(end=at(minutes=3)),
    ]
    lines += [
        *Attempt(4).events(end=at(minutes=3)),
        *Attempt(5).successful_events(user="bo", end=at(minutes=2)),
    ]
    assert answer(
        "failure_streaks",
        lines,
        [Attempt(app).section(1, app_name_entry()) for app in range(1, 6)],
    ) == [
        ("ana", "Job1", 1, 2, at(minutes=1), at(minutes=3), at(minutes=3), 120_000),
        ("ana", "Job1", 2, 1, at(minutes=3), at(minutes=3), None, None),
    ]


def test_user_top_category_breaks_ties_by_lowest_category(answer):
    retry = Attempt(1, 2)
    lines = [
        *A.events(),
        *retry.events(),
        *B.successful_events(),
        *C.events(user="Ana"),
        Attempt(1, 3).start(),
    ]
    assert answer(
        "user_failure_rates",
        lines,
        [A.section(1), retry.section(1, stage_failure_entry()), B.section(1)],
    ) == [
        ("Ana", 1, 1, 1, 1.0, None),
        ("ana", 2, 3, 2, 0.666667, 8),
    ]


def test_rollup_depth_distinguishes_null_queue_from_subtotal(answer):
    assert answer(
        "failure_rollup",
        [*A.events(), *Attempt(1, 2).events(), B.end(), B.exit()],
        [A.section(1)],
    ) == [
        (0, None, None, None, 3, 2, 120_000),
        (1, None, None, None, 1, 1, 0),
        (1, "default", None, None, 2, 1, 120_000),
        (2, None, None, None, 1, 1, 0),
        (2, "default", "ana", None, 2, 1, 120_000),
        (3, None, None, 0, 1, 1, 0),
        (3, "default", "ana", 0, 1, 1, 60_000),
        (3, "default", "ana", 9, 1, 1, 60_000),
    ]


def test_top_exceptions_returns_five_with_share_of_total(answer):
    records = [
        Attempt(1, attempt_no).section(1, make_stack_trace(APP_MASTER_ERROR, name))
        for attempt_no, name in enumerate("zzfedcba")
    ]
    assert answer("top_exceptions", records=records) == [
        (9, 1, "z", 2, 1, 0.25),
        *[(9, rank, name, 1, 1, 0.125) for rank, name in enumerate("abcd", start=2)],
    ]


def test_failing_code_lines_require_program_and_line_number(answer):
    records = [
        Attempt(1, n).section(1, app_name_entry(), stage_failure_entry(), failure(name))
        for n, name in enumerate("ba")
    ]
    records += [B.section(1, app_name_entry(), stage_failure_entry(line=7))]
    records += [
        C.section(1, app_name_entry()),
        Attempt(4).section(1, stage_failure_entry()),
    ]
    assert answer("failing_code_lines", records=records) == [
        ("Job1", 7, 1, 1, "Exception", 0.333333),
        ("Job1", 40, 2, 1, "a", 0.666667),
    ]


def test_retry_requires_consecutive_attempt_number(answer):
    lines = [*A.events(), *Attempt(1, 2).events(), *Attempt(1, 3).successful_events()]
    lines += [
        *B.events(),
        *Attempt(2, 3).successful_events(),
        *C.events(),
        Attempt(3, 2).start(),
    ]
    assert answer(
        "retry_outcomes", lines, [A.section(1), Attempt(1, 2).section(1)]
    ) == [
        (0, 2, 0, 0, 0, None),
        (9, 2, 2, 1, 1, 0.5),
    ]


def test_exit_codes_count_each_diagnosed_attempt_once(answer):
    lines = [A.exit(15), A.exit(15), A.exit(-1), B.exit(15), C.exit(15)]
    assert answer(
        "exit_code_categories",
        lines,
        [A.section(1), B.section(1, stage_failure_entry())],
    ) == [
        (-1, 9, 1, 1.0),
        (15, 8, 1, 0.5),
        (15, 9, 1, 0.5),
    ]


def test_failure_factor_must_meet_min_lift_over_each_subset(answer):
    lines = []
    for app, (user, queue, failures) in enumerate(
        [("ana", "x", 5), ("ana", "y", 3), ("bo", "x", 0), ("bo", "y", 0)]
    ):
        for attempt_no in range(5):
            attempt = Attempt(app, attempt_no)
            exit_code = int(attempt_no < failures)
            lines += [
                attempt.activation(user, queue=queue),
                attempt.end("KILLED"),
                attempt.exit(exit_code),
            ]
            lines += [
                attempt.allocation(container_no, host)
                for container_no, host in enumerate("aab", start=1)
            ]
    # Failure rates are 0.4 overall, 0.8 for the user, 0.5 (1.25 * 0.4) for the queue and 1 (1.25 * 0.8) for both.
    assert answer("failure_factors", lines) == [
        (None, "x", None, None, None, 10, 5, 0.5, 1.25),
        ("ana", None, None, None, None, 10, 8, 0.8, 2.0),
        ("ana", "x", None, None, None, 5, 5, 1.0, 2.5),
    ]
    assert [
        row[:2]
        for row in answer("failure_factors", lines, options={"min_lift": "1.2501"})
    ] == [("ana", None)]
