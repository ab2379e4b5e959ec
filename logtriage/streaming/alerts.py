"""Streaming alerts for per-user failure bursts and overdue attempts. Late-arriving lines can retract either alert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from logtriage import formats
from logtriage.analytics.trends import detect_failure_bursts
from logtriage.distributed.branches import run_in_parallel
from logtriage.distributed.checkpoints import materialize
from logtriage.distributed.joins import lookup
from logtriage.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    epoch_millis,
    from_epoch_millis,
    parse_rm_time,
    time_bucket,
)
from logtriage.jobs.incremental import AttemptFacts, attempt_shard
from logtriage.keys import ATTEMPT_KEY, ATTEMPT_SCHEMA
from logtriage.operators.events import get_report_formats, rm_events
from logtriage.operators.history import attempt_history, failed
from logtriage.sources.batches import BatchFolders, FactStore, KeyedTable, ShardFilter
from logtriage.streaming.live import LiveTable

_FAILURE_COLUMNS = [*ATTEMPT_KEY, "user_name", "ended_at"]
_CHANGE_SCHEMA = (
    f"{ATTEMPT_SCHEMA}, user_name string, ended_at timestamp_ntz, weight bigint"
)
_TIMES_SCHEMA = f"{ATTEMPT_SCHEMA}, start_ms bigint, end_ms bigint"


class LiveBursts(LiveTable):
    """Incrementally maintained failure bursts per user (see ``analytics.trends.detect_failure_bursts``).

    A late-arriving line can change a failure's time or user, so each batch first computes a changelog for its
    attempts: weight 1 for an inserted failure and -1 for a retracted one. It then recomputes failure chains for the
    affected users only, starting from the earliest stored chain that a change can affect. Chains below the burst
    threshold are also stored.
    """

    inputs = ("rm_log",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_ms: int = 30 * MINUTE_MS,
        min_failures: int = 3,
    ):
        super().__init__(spark, folder)
        self._gap_ms = gap_ms
        self._min_failures = min_failures
        schema = (
            "user_name string, first_failed_at timestamp_ntz, last_failed_at timestamp_ntz, failures bigint, "
            "applications bigint"
        )
        self._events = AttemptFacts(spark, f"{folder}/events")
        self._changes = BatchFolders(
            spark, f"{folder}/changes", time_bucket(F.col("ended_at"), DAY_MS)
        )
        last_failure_day = time_bucket(F.col("last_failed_at"), DAY_MS)
        self._chains = KeyedTable(
            spark,
            f"{folder}/table",
            ["user_name", "last_failed_at"],
            schema,
            last_failure_day,
        )

    def read(self) -> DataFrame:
        return self._chains.read().filter(F.col("failures") >= self._min_failures)

    def _writers(self, lines: DataFrame) -> list[DataStreamWriter]:
        return [
            self._for_each_batch(
                rm_events(lines, get_report_formats("activation", "end", "exit")),
                self._absorb,
            )
        ]

    def _absorb(self, batch_no: int, events: DataFrame) -> None:
        if self._chains.folders.is_finished(batch_no):
            return
        current_events = self._events.add(batch_no, events).facts
        previous_events = current_events.filter(F.col("batch_no") < batch_no)
        insertions, retractions = run_in_parallel(
            self.spark,
            lambda: _get_weighted_failures(current_events, weight=1),
            lambda: _get_weighted_failures(previous_events, weight=-1),
        )
        self._changes.append(
            batch_no, _compute_net_changes(insertions.union(retractions))
        )

        changes = self._changes.read_batch(_CHANGE_SCHEMA, batch_no)
        affected_since = _get_earliest_time_per_user(
            changes.select("user_name", epoch_millis(F.col("ended_at")) - self._gap_ms)
        )
        stale_chains = materialize(
            _filter_since(
                self._chains.read(
                    batch_no - 1, _build_day_shard_filter(affected_since)
                ),
                "last_failed_at",
                affected_since,
            )
        )
        recompute_since = _get_earliest_time_per_user(
            affected_since.union(
                stale_chains.select("user_name", epoch_millis(F.col("first_failed_at")))
            )
        )
        recent_changes = _filter_since(
            self._changes.read(
                _CHANGE_SCHEMA, batch_no, _build_day_shard_filter(recompute_since)
            ),
            "ended_at",
            recompute_since,
        )
        chains = detect_failure_bursts(
            materialize(_compute_net_changes(recent_changes)),
            self._gap_ms,
            min_failures=1,
        )
        self._chains.replace(batch_no, chains, stale_chains)


class LiveOverdueAttempts(LiveTable):
    """Attempts that did not end within ``allowed_ms`` of their launch.

    The clock is the maximum event time (a line's leading timestamp) seen so far, so replaying a log raises the same
    alerts. Each batch evaluates the attempts it has lines for, plus those whose deadline the clock has just passed.
    """

    inputs = ("rm_log",)

    def __init__(self, spark: SparkSession, folder: str, allowed_ms: int = HOUR_MS):
        super().__init__(spark, folder)
        self._allowed_ms = allowed_ms
        self._clock = BatchFolders(spark, f"{folder}/clock")
        self._launches = BatchFolders(
            spark, f"{folder}/launches", F.floor(F.col("start_ms") / DAY_MS)
        )
        self._times = FactStore(spark, f"{folder}/times", ATTEMPT_KEY, attempt_shard())
        schema = f"{ATTEMPT_SCHEMA}, started_at timestamp_ntz, due_at timestamp_ntz, ended_at timestamp_ntz"
        self._alerts = KeyedTable(
            spark, f"{folder}/table", ATTEMPT_KEY, schema, attempt_shard()
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _writers(self, lines: DataFrame) -> list[DataStreamWriter]:
        events = rm_events(
            lines,
            {
                "start": formats.START,
                "end": formats.END,
                "tick": formats.ANY_TIMED_LINE,
            },
        )
        return [
            self._for_each_batch(
                events.withColumn("ms", epoch_millis(parse_rm_time("event_time"))),
                self._absorb,
            )
        ]

    def _absorb(self, batch_no: int, events: DataFrame) -> None:
        if self._alerts.folders.is_finished(batch_no):
            return
        attempt_times = materialize(
            events.groupBy(*ATTEMPT_KEY).agg(
                F.expr("min(if(kind = 'start', ms, NULL)) AS start_ms"),
                F.expr("min(if(kind = 'end', ms, NULL)) AS end_ms"),
                F.max("ms").alias("clock_ms"),
            )
        )
        previous_clock_ms, clock_ms = self._advance_clock(batch_no, attempt_times)
        attempts = attempt_times.filter("attempt IS NOT NULL").drop("clock_ms")
        self._launches.append(
            batch_no, attempts.filter("start_ms IS NOT NULL AND end_ms IS NULL")
        )
        if previous_clock_ms is not None:
            min_start_ms = previous_clock_ms - self._allowed_ms
            max_start_ms = clock_ms - self._allowed_ms
            days = range(min_start_ms // DAY_MS, max_start_ms // DAY_MS + 1)
            previous_launches = self._launches.read(
                _TIMES_SCHEMA, batch_no - 1, lambda day: int(day) in days
            )
            attempts = attempts.union(
                previous_launches.filter(
                    F.col("start_ms").between(min_start_ms, max_start_ms)
                )
            )
        affected = self._times.add(batch_no, attempts)

        start_ms = F.col("start_ms")
        end_ms = F.col("end_ms")
        due_ms = start_ms + self._allowed_ms
        alerts = (
            affected.facts.groupBy(*ATTEMPT_KEY)
            .agg(F.min(start_ms).alias("start_ms"), F.min(end_ms).alias("end_ms"))
            .filter(F.coalesce(end_ms, F.lit(clock_ms)) > due_ms)
            .select(
                *ATTEMPT_KEY,
                from_epoch_millis(start_ms).alias("started_at"),
                from_epoch_millis(due_ms).alias("due_at"),
                from_epoch_millis(end_ms).alias("ended_at"),
            )
        )
        self._alerts.replace(batch_no, alerts, affected.keys)

    def _advance_clock(
        self, batch_no: int, attempt_times: DataFrame
    ) -> tuple[int | None, int | None]:
        """Advance the event-time clock and return its values before and after the batch (None until a line is seen)."""

        def compact_readings(readings: DataFrame) -> DataFrame:
            max_exprs = [F.max(name).alias(name) for name in readings.columns]
            return (
                readings.groupBy(F.col("batch_no") == batch_no)
                .agg(*max_exprs)
                .select(*readings.columns)
            )

        self._clock.append(
            batch_no,
            attempt_times.agg(F.max("clock_ms").alias("clock_ms")),
            compact_readings,
        )
        readings = self._clock.read("clock_ms bigint, batch_no bigint", as_of=batch_no)
        return readings.agg(
            F.max(F.when(F.col("batch_no") < batch_no, F.col("clock_ms"))),
            F.max("clock_ms"),
        ).first()


def _get_weighted_failures(events: DataFrame, weight: int) -> DataFrame:
    failures = failed(attempt_history(events)).filter(
        "user_name IS NOT NULL AND ended_at IS NOT NULL"
    )
    return failures.select(*_FAILURE_COLUMNS, F.lit(weight).alias("weight"))


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(*_FAILURE_COLUMNS)
        .agg(F.sum("weight").alias("weight"))
        .filter("weight <> 0")
    )


def _get_earliest_time_per_user(user_times: DataFrame) -> DataFrame:
    """Return each user's earliest time as ``since_ms``, given (user, epoch milliseconds) rows."""
    return materialize(
        user_times.toDF("user_name", "ms")
        .groupBy("user_name")
        .agg(F.min("ms").alias("since_ms"))
    )


def _build_day_shard_filter(cutoffs: DataFrame) -> ShardFilter:
    earliest_ms = cutoffs.agg(F.min("since_ms")).first()[0]
    return lambda day: earliest_ms is not None and int(day) >= earliest_ms // DAY_MS


def _filter_since(df: DataFrame, time_col: str, cutoffs: DataFrame) -> DataFrame:
    return lookup(df, cutoffs, ["user_name"]).filter(
        epoch_millis(F.col(time_col)) >= F.col("since_ms")
    )
