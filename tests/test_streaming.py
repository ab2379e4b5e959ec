"""Test streaming tables one micro-batch at a time, restarting from the checkpoint for each batch."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from logtriage.sources.batches import BatchFolders, KeyedTable
from logtriage.sources.tables import stream_table
from logtriage.streaming.alerts import LiveBursts, LiveOverdueAttempts
from logtriage.streaming.registers import LiveEvents, LiveExceptions
from logtriage.streaming.reports import LiveDiagnoses, LiveFailedAttempts, LiveReport
from logtriage.streaming.windows import LiveFailureWindows
from tests.logs import (
    EXECUTOR_ERROR,
    APP_MASTER_ERROR,
    NOON,
    Attempt,
    at,
    entry,
    app_name_entry,
    format_rm_time,
    stage_failure_entry,
    success,
    make_stack_trace,
)
from tests.support import to_table_rows, collect_sorted_rows, write_parquet


class StreamFeeder:
    """Write one file per input stream and process pending files with a new instance of the streaming table."""

    def __init__(self, spark, base_dir: Path, table_cls):
        self._spark = spark
        self._folder = base_dir
        self._live_table = table_cls
        self._deliveries = 0

    @property
    def table(self):
        return self._live_table(self._spark, str(self._folder / "live"))

    def drop_off(self, *batches: list[tuple]):
        self._deliveries += 1
        for name, rows in zip(self._live_table.inputs, batches):
            write_parquet(
                self._folder / name / f"{self._deliveries}.parquet", name, rows
            )
        return [
            stream_table(self._spark, str(self._folder / name), name)
            for name in self._live_table.inputs
        ]

    def deliver(self, *batches: list[tuple]):
        self.table.catch_up(*self.drop_off(*batches))
        return self.table.read()


def test_events_are_deduplicated_by_line_id(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, LiveEvents)
    line = Attempt().start()
    first_batch = to_table_rows([line, None, "noise"])
    assert collect_sorted_rows(feeder.deliver(first_batch * 2), "line_id") == [(1,)]
    assert collect_sorted_rows(
        feeder.deliver(first_batch + to_table_rows([line], 9, at(days=-30))), "line_id"
    ) == [(1,), (9,)]


def test_running_stream_processes_new_input_files(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, LiveEvents)
    (query,) = feeder.table.start(*feeder.drop_off([]), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        input_df = spark.createDataFrame(
            to_table_rows([Attempt().start()]), feeder.drop_off()[0].schema
        )
        input_df.write.mode("append").parquet(str(tmp_path / "rm_log"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(feeder.table.read(), "kind") == [("start",)]


def test_exception_table_recovers_from_failure_after_batch_write(
    spark, tmp_path, monkeypatch
):
    feeder = StreamFeeder(spark, tmp_path, LiveExceptions)
    record = Attempt().section(
        1,
        make_stack_trace(APP_MASTER_ERROR, "a.B"),
        make_stack_trace(EXECUTOR_ERROR, "a.B"),
    )
    assert collect_sorted_rows(feeder.deliver(to_table_rows([record], 5))) == [
        ("a.B", 1, NOON, NOON, 5)
    ]

    original_replace = KeyedTable.replace

    def replace_then_fail(*args):
        original_replace(*args)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "replace", replace_then_fail)
        feeder.deliver(
            to_table_rows([record], 5) + to_table_rows([record, record], 7, at(days=-9))
        )
    assert collect_sorted_rows(
        feeder.deliver(to_table_rows([record], 1, at(days=1)))
    ) == [("a.B", 4, at(days=-9), at(days=1), 7)]


def test_windows_count_distinct_attempts_and_quarantine_late_lines(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, LiveFailureWindows)
    early_rows = to_table_rows(
        [Attempt(9).end("KILLED", at(minutes=134))], 2, at(minutes=74)
    )
    feeder.deliver(to_table_rows([Attempt(1).end(time=at(minutes=14))]) + early_rows)
    rows_at_cutoff = to_table_rows(
        [Attempt(app_id).end(time=at(minutes=14)) for app_id in (1, 2)],
        3,
        at(minutes=74),
    )
    late_rows = to_table_rows(
        [Attempt(3).end(time=at(minutes=14))], 5, at(minutes=74, microseconds=1)
    )
    counts_df = feeder.deliver(rows_at_cutoff + late_rows).filter(
        "final_state = 'FAILED'"
    )
    assert collect_sorted_rows(counts_df, "window_start", "attempts") == [
        (at(minutes=start), 2) for start in (-45, -30, -15, 0)
    ]
    assert collect_sorted_rows(feeder.table.read_set_aside()) == late_rows


def test_windows_handle_pre_epoch_timestamps_and_out_of_order_batches(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, LiveFailureWindows)
    timestamps = [at(days=5), NOON, datetime(1969, 12, 31, 23, 45)]
    batches = [
        to_table_rows([Attempt().end(time=ts + timedelta(minutes=1))], 1, ts)
        for ts in timestamps
    ]
    feeder.deliver(batches[0])
    expected = sorted(
        (ts - timedelta(minutes=15 * offset), 1)
        for ts in timestamps
        for offset in range(4)
    )
    assert (
        collect_sorted_rows(
            feeder.deliver(batches[1] + batches[2]), "window_start", "attempts"
        )
        == expected
    )
    assert collect_sorted_rows(feeder.table.read_set_aside()) == []


def test_failed_attempt_is_emitted_once_complete_and_updated_by_late_lines(
    spark, tmp_path
):
    feeder = StreamFeeder(spark, tmp_path, LiveFailedAttempts)
    first_attempt = Attempt(1, 1)
    second_attempt = Attempt(1, 2)
    columns = ("attempt", "user_name", "container_count")
    assert (
        collect_sorted_rows(
            feeder.deliver(
                to_table_rows(first_attempt.events()[1:] + second_attempt.events()[1:])
            )
        )
        == []
    )
    assert collect_sorted_rows(
        feeder.deliver(to_table_rows([first_attempt.activation("zoe")])), *columns
    ) == [(1, "zoe", 1), (2, "zoe", 1)]
    late_lines = [
        first_attempt.activation("ana"),
        second_attempt.allocation(1),
        second_attempt.allocation(2),
    ]
    assert collect_sorted_rows(feeder.deliver(to_table_rows(late_lines)), *columns) == [
        (1, "ana", 1),
        (2, "ana", 2),
    ]


def test_diagnosis_is_updated_and_retracted(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, LiveDiagnoses)
    attempt = Attempt()
    steps = [
        ([attempt.section(3), None, "no header"], [(5,)]),
        ([attempt.section(1, stage_failure_entry(attempt.blame(2)))], [(12,)]),
        ([attempt.section(2, make_stack_trace(EXECUTOR_ERROR, "a.B"))], [(13,)]),
        ([attempt.section(1, stage_failure_entry(attempt.blame(2)), success())], []),
    ]
    for records, expected in steps:
        assert (
            collect_sorted_rows(feeder.deliver(to_table_rows(records)), "rule_no")
            == expected
        )


def test_report_waits_for_both_input_streams(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, LiveReport)
    first_attempt = Attempt(1)
    second_attempt = Attempt(2)
    assert (
        collect_sorted_rows(
            feeder.deliver(
                to_table_rows(first_attempt.events()),
                to_table_rows([second_attempt.section(1, app_name_entry())]),
            )
        )
        == []
    )
    assert collect_sorted_rows(
        feeder.deliver(
            to_table_rows(second_attempt.events()),
            to_table_rows([first_attempt.section(1)]),
        ),
        "app_id",
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        feeder.deliver(
            [],
            to_table_rows([second_attempt.section(1, entry("INFO A: b"), success())]),
        ),
        "app_id",
    ) == [(1,)]


def test_late_lines_merge_and_split_bursts(spark, tmp_path):
    def make_failure_rows(*minutes):
        return to_table_rows(
            line
            for n in minutes
            for line in Attempt(n).events(user="zoe", end=at(minutes=n))
        )

    feeder = StreamFeeder(spark, tmp_path, LiveBursts)
    columns = ("first_failed_at", "failures")
    assert collect_sorted_rows(
        feeder.deliver(make_failure_rows(1, 2, 3, 33, 34, 35)), *columns
    ) == [(at(minutes=1), 3), (at(minutes=33), 3)]
    assert collect_sorted_rows(feeder.deliver(make_failure_rows(20)), *columns) == [
        (at(minutes=1), 7)
    ]
    owner_updates = to_table_rows(
        [Attempt(20).activation("ana"), Attempt(1).activation("ana")]
    )
    assert collect_sorted_rows(feeder.deliver(owner_updates), *columns) == [
        (at(minutes=33), 3)
    ]


def test_burst_extends_across_midnight_and_earlier_bursts_are_preserved(
    spark, tmp_path
):
    def make_failure_rows(*minutes):
        return to_table_rows(
            line for n in minutes for line in Attempt(1, n).events(end=at(minutes=n))
        )

    feeder = StreamFeeder(spark, tmp_path, LiveBursts)
    feeder.deliver(make_failure_rows(1, 2, 3, 2110, 2135, 2160, 2185))
    assert collect_sorted_rows(
        feeder.deliver(make_failure_rows(2210, 2240)),
        "first_failed_at",
        "last_failed_at",
        "failures",
    ) == [
        (at(minutes=1), at(minutes=3), 3),
        (at(minutes=2110), at(minutes=2210), 5),
    ]


def test_overdue_alerts_use_event_time(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, LiveOverdueAttempts)
    overdue_attempt = Attempt(1)
    on_time_attempt = Attempt(2)
    due_at = at(hours=1)
    columns = ("app_id", "due_at", "ended_at")
    assert (
        collect_sorted_rows(
            feeder.deliver(
                to_table_rows(
                    [
                        overdue_attempt.start(),
                        on_time_attempt.start(),
                        format_rm_time(due_at),
                        "2025-13-01 00:00:00,000",
                    ]
                )
            )
        )
        == []
    )
    rows_after_deadline = to_table_rows(
        [format_rm_time(due_at + timedelta(milliseconds=1)) + " noise"]
    )
    assert collect_sorted_rows(feeder.deliver(rows_after_deadline), *columns) == [
        (1, due_at, None),
        (2, due_at, None),
    ]
    end_rows = to_table_rows(
        [
            overdue_attempt.end(time=at(hours=2)),
            on_time_attempt.end("FINISHING", due_at),
        ]
    )
    assert collect_sorted_rows(feeder.deliver(end_rows), *columns) == [
        (1, due_at, at(hours=2))
    ]


def test_alerts_are_sharded_and_clock_state_is_compacted_to_two_rows(spark, tmp_path):
    class EagerlyCompactedAlerts(LiveOverdueAttempts):
        def __init__(self, session, base_dir):
            super().__init__(session, base_dir)
            self._clock = BatchFolders(session, f"{base_dir}/clock", snapshot_every=1)

    feeder = StreamFeeder(spark, tmp_path, EagerlyCompactedAlerts)
    feeder.deliver(to_table_rows([Attempt(1).start(), Attempt(50_000).start()]))
    feeder.deliver(to_table_rows([format_rm_time(at(minutes=30))]))
    assert collect_sorted_rows(
        feeder.deliver(to_table_rows([format_rm_time(at(hours=2))])), "app_id"
    ) == [(1,), (50_000,)]
    assert len(list(tmp_path.glob("live/table/batch=2/shard=*"))) == 2
    assert (
        BatchFolders(spark, f"{tmp_path}/live/clock").read("clock_ms bigint").count()
        == 2
    )
