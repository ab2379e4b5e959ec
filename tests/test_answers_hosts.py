"""Tests for the host and memory queries against hand-computed expected results."""

from tests.logs import (
    CLUSTER_TIMESTAMP,
    NOON,
    Attempt,
    at,
    app_name_entry,
    node_loss,
    stage_failure_entry,
)

A, B, C = Attempt(1), Attempt(2), Attempt(3)
NODES = [("a", "rack1", 2048), ("idle", "rack2", 0)]


def make_failed_attempt_lines(
    attempt: Attempt, hosts: str, end=at(minutes=1)
) -> list[str]:
    """Build log lines for a failed attempt with one container per entry in `hosts`, numbered from 1."""
    allocations = [
        attempt.allocation(container_no, host)
        for container_no, host in enumerate(hosts, start=1)
    ]
    return [*allocations, attempt.exit(), attempt.end(time=end)]


def test_missing_logs_count_only_finished_attempts(answer):
    lines = [
        *make_failed_attempt_lines(A, "aa"),
        A.allocation(2, "a"),
        A.allocation(2, "A"),
        B.allocation(1, "a"),
        B.end(),
    ]
    assert answer(
        "missing_logs_by_host", lines, [A.section(1)], cluster_nodes=NODES
    ) == [
        ("A", None, 1, 1, 1.0),
        ("a", "rack1", 2, 1, 0.5),
    ]


def test_wasted_memory_is_memory_times_duration(answer):
    lines = [
        A.activation(),
        *make_failed_attempt_lines(A, "ab", at(hours=1)),
        A.release(2, at(minutes=30)),
    ]
    lines += [
        B.activation("bo"),
        *make_failed_attempt_lines(B, "a", at(minutes=30)),
        *make_failed_attempt_lines(C, "a"),
        *Attempt(4).successful_events(),
    ]
    assert answer("wasted_memory", lines, [A.section(1)]) == [
        ("ana", 9, 1, 2, 1.5, 0.75),
        ("bo", 0, 1, 1, 0.5, 0.25),
    ]


def test_host_blame_rate_is_compared_with_overall_rate(answer):
    records = [
        A.section(1, stage_failure_entry(A.blame(2))),
        B.section(1, stage_failure_entry(B.blame(2))),
    ]
    # One executor in five is blamed, so the standard deviation is 0.4 for one executor and 0.8 for four.
    assert answer(
        "host_blame_rates",
        make_failed_attempt_lines(A, "dabbbb"),
        records,
        cluster_nodes=NODES,
    ) == [
        ("a", "rack1", 1, 1, 1.0, 2.0),
        ("b", None, 4, 0, 0.0, -1.0),
    ]


def test_host_fault_scores_adjust_for_program_failure_rate(answer):
    records = [
        attempt.section(
            1,
            app_name_entry(f"Job P{attempt.app}"),
            stage_failure_entry(attempt.blame(2)),
        )
        for attempt in (A, B)
    ]
    # The factors of hosts a and b always sum to 2, which keeps the first program's rate at 0.5.
    assert answer(
        "host_fault_scores",
        [
            *make_failed_attempt_lines(A, "dab"),
            *make_failed_attempt_lines(B, "dc"),
            *make_failed_attempt_lines(C, "da"),
        ],
        records,
    ) == [
        ("a", 1, 1, 0.5, 1.333333),
        ("b", 1, 0, 0.5, 0.666667),
        ("c", 1, 1, 1.0, 1.0),
    ]


def test_node_loss_window_includes_ten_minute_boundary(answer):
    lines = [
        *make_failed_attempt_lines(A, "aa", at(minutes=10)),
        *make_failed_attempt_lines(B, "a", at(minutes=10, milliseconds=1)),
    ]
    lines += [
        *make_failed_attempt_lines(C, "a"),
        C.release(1),
        node_loss("a"),
        node_loss("a"),
        node_loss("b"),
    ]
    assert answer("node_loss_impact", lines) == [
        ("a", NOON, 3, 2, 1),
        ("b", NOON, 0, 0, 0),
    ]


def test_node_loss_counts_containers_from_earlier_days_and_ignores_duplicates(answer):
    lines = [
        A.allocation(1, "a", at(days=-2)),
        A.release(1, at(days=2)),
        A.allocation(2, "a", at(days=-3)),
    ]
    lines += [B.allocation(1, "a", at(days=-1)), B.exit(), B.end(time=at(minutes=5))]
    lines += [
        C.allocation(1, "a", at(days=-1)),
        C.release(1, at(days=-1, hours=1)),
        C.allocation(2, "a", at(days=1)),
    ]
    lines += [
        node_loss("a"),
        node_loss("a", at(days=3)),
        node_loss("a", "2025-02-30 00:00:00,000"),
        None,
        "",
    ]
    assert answer("node_loss_impact", lines * 2) == [
        ("a", NOON, 3, 2, 1),
        ("a", at(days=3), 2, 2, 0),
    ]


def test_node_loss_prunes_containers_that_ran_on_other_days(
    answer, recorded_checkpoints
):
    lines = [*make_failed_attempt_lines(A, "a"), node_loss("a")]
    for day in range(1, 100):
        lines += [
            B.allocation(day, "a", at(days=-day)),
            B.release(day, at(days=-day, hours=1)),
        ]
    assert answer("node_loss_impact", lines) == [("a", NOON, 1, 1, 1)]
    sliced_dfs = [df for df in recorded_checkpoints if "_slice" in df.columns]
    assert sliced_dfs and all(df.count() < 20 for df in sliced_dfs)


def test_host_load_includes_containers_starting_or_ending_at_failure_time(answer):
    lines = [
        *make_failed_attempt_lines(A, "aab"),
        B.allocation(1, "a", at(minutes=1)),
        B.allocation(2, "a", memory="?"),
    ]
    lines += [B.allocation(3, "a"), B.release(3, at(minutes=1, milliseconds=-1))]
    host_load = answer(
        "host_load_at_failure",
        lines,
        [A.section(1, stage_failure_entry(A.blame(2)))],
        cluster_nodes=NODES,
    )
    assert host_load == [(1, 1, "a", at(minutes=1), 4, 3072, 1.5)]


def test_incidents_transitively_group_failures_exactly_sixty_seconds_apart(answer):
    after_gap = at(seconds=180, milliseconds=1)
    lines = [
        *make_failed_attempt_lines(A, "a", NOON),
        *make_failed_attempt_lines(B, "ab", at(seconds=60)),
        *make_failed_attempt_lines(C, "b", at(seconds=120)),
    ]
    assert answer(
        "failure_incidents",
        [
            *lines,
            *make_failed_attempt_lines(Attempt(4), "b", after_gap),
            *make_failed_attempt_lines(Attempt(5), "", NOON),
        ],
    ) == [
        *[
            (app, 1, f"{CLUSTER_TIMESTAMP}_1_1", 3, NOON, at(seconds=120))
            for app in (1, 2, 3)
        ],
        (4, 1, f"{CLUSTER_TIMESTAMP}_4_1", 1, after_gap, after_gap),
        (5, 1, f"{CLUSTER_TIMESTAMP}_5_1", 1, NOON, NOON),
    ]


def test_queue_memory_fills_hours_without_events_and_excludes_release_time(answer):
    lines = [
        A.activation(),
        A.allocation(1, time=at(minutes=30), memory=100),
        A.release(1, at(hours=3)),
    ]
    lines += [
        B.activation(),
        B.allocation(1, time=at(minutes=15), memory=40),
        B.exit(),
        B.end(time=at(minutes=45)),
    ]
    lines += [
        A.allocation(2, time=at(minutes=45), memory=40),
        A.release(2, at(hours=1)),
    ]
    lines += [
        C.allocation(1, time=at(minutes=150), memory=10),
        C.allocation(2, memory=0),
    ]
    lines += [C.allocation(3), C.release(3)]
    assert answer("queue_memory_usage", lines) == [
        (None, at(hours=2), 1, 10, at(minutes=150), 10, 5.0),
        ("default", NOON, 3, 140, at(minutes=30), 140, 80.0),
        ("default", at(hours=1), 1, 100, at(hours=1), 100, 100.0),
        ("default", at(hours=2), 1, 100, at(hours=2), 100, 100.0),
    ]
