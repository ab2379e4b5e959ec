"""Tests for ResourceManager log parsing. All cases share one run, each with its own application ID."""

import pytest

from logtriage.operators import attempts, events
from logtriage.operators.report import report_table
from tests.logs import CLUSTER_TIMESTAMP, Attempt, at
from tests.support import collect_sorted_rows, create_text_df

START = "2025-03-10 12:00:00,000"
END = "2025-03-10 12:01:00,000"
ONE_CONTAINER = "1@n1.example.org"
BASELINE_ROW = ("ana", START, END, ONE_CONTAINER)


def without_event(index: int):
    return lambda a: [
        line for position, line in enumerate(a.events()) if position != index
    ]


CASES = {
    "all five events": (lambda a: a.events(), [BASELINE_ROW]),
    "no activation": (without_event(0), []),
    "no allocation": (without_event(1), []),
    "no start": (without_event(2), []),
    "no exit": (without_event(3), []),
    "no end": (without_event(4), []),
    "failed with exit code zero": (lambda a: a.events("FAILED", 0), [BASELINE_ROW]),
    "killed with an exit code": (lambda a: a.events("KILLED", -1000), [BASELINE_ROW]),
    "killed with exit code zero": (lambda a: a.events("KILLED", 0), []),
    "repeated start": (lambda a: [*a.events(), a.start()], [BASELINE_ROW] * 2),
    "repeated end and exit": (
        lambda a: [*a.events(), a.end(), a.exit()],
        [BASELINE_ROW] * 4,
    ),
    "repeated activation": (lambda a: [*a.events(), a.activation()], [BASELINE_ROW]),
    "second user": (
        lambda a: [*a.events(), a.activation("bjørn.k-x")],
        [BASELINE_ROW, ("bjørn.k-x", *BASELINE_ROW[1:])],
    ),
    "one of two ends fails": (
        lambda a: [*a.events("FAILED", 0), a.end("FINISHING", at(hours=1))],
        [BASELINE_ROW],
    ),
    "carriage returns": (
        lambda a: [f"{line[:60]}\r{line[60:]}\r" for line in a.events()],
        [BASELINE_ROW],
    ),
    "space after the exit code": (lambda a: [*without_event(3)(a), a.exit() + " "], []),
    "character before the time": (
        lambda a: [*without_event(2)(a), " " + a.start()],
        [],
    ),
    "impossible date": (
        lambda a: [*without_event(2)(a), a.start("2025-02-30 25:00:00,000")],
        [("ana", "2025-02-30 25:00:00,000", END, ONE_CONTAINER)],
    ),
    "lines run together": (
        lambda a: [
            *without_event(2)(a),
            Attempt(99).change("NEW", "S") + a.start(at(hours=1)),
        ],
        [BASELINE_ROW],
    ),
    "containers by number, then host": (
        lambda a: [
            a.allocation(10, "z"),
            a.allocation(2, "a.b.c.d.e"),
            a.allocation(2, "N-1"),
            a.allocation(),
        ]
        + a.events(),
        [
            (
                "ana",
                START,
                END,
                f"{ONE_CONTAINER},{ONE_CONTAINER},2@N-1,2@a.b.c.d.e,10@z",
            )
        ],
    ),
}


def failed_attempts(spark, lines):
    return report_table(
        attempts.failed_attempts(
            attempts.count_events(events.rm_events(create_text_df(spark, lines)))
        )
    )


@pytest.fixture(scope="module")
def found(spark):
    lines = [
        line
        for app, (build_lines, _) in enumerate(CASES.values())
        for line in build_lines(Attempt(app))
    ]
    return collect_sorted_rows(failed_attempts(spark, [*lines, None, "", "noise"]))


@pytest.mark.parametrize(("app", "case"), list(enumerate(CASES)))
def test_failed_attempts(found, app, case):
    assert [row[3:] for row in found if row[1] == app] == CASES[case][1]


def test_ids_support_any_cluster_epoch_and_length(spark):
    valid_attempts = [
        Attempt(7, 1, 5, ""),
        Attempt(7, 1, CLUSTER_TIMESTAMP, "e117_"),
        Attempt(123456, 100, CLUSTER_TIMESTAMP),
    ]
    overflow_attempt = Attempt(8, 2**31)
    result_df = failed_attempts(
        spark,
        [
            line
            for attempt in [*valid_attempts, overflow_attempt]
            for line in attempt.events()
        ],
    )
    assert collect_sorted_rows(result_df, "cluster_ts", "app_id", "attempt") == [
        attempt.key for attempt in valid_attempts
    ]


@pytest.mark.parametrize(
    ("first", "last", "apps"), [(2, 3, [2, 3]), (3, 2, []), (-9, 2**40, [1, 2, 3, 4])]
)
def test_app_range_includes_both_bounds(spark, first, last, apps):
    starts = events.attempt_starts(
        create_text_df(spark, [Attempt(app).start() for app in (1, 2, 3, 4)])
    )
    assert collect_sorted_rows(
        events.filter_by_app_range(starts, first, last), "app_id"
    ) == [(app,) for app in apps]


def test_search_requires_full_line_match(spark):
    lines = create_text_df(spark, ["ab", "a\rb\r", "abc", "xab", "c\nd", "AB", None])
    assert collect_sorted_rows(events.matching_lines(lines, "ab|c.d"), "line_text") == [
        ("ab",),
        ("ab",),
        ("c\nd",),
    ]
