"""Hourly memory usage per queue.

A container's memory is added to its queue's running total on allocation and subtracted on release. A zero-delta event
is inserted at the start of every hour in which the queue uses memory, so each hour can be aggregated independently.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize
from logtriage.distributed.joins import lookup
from logtriage.distributed.ordered import running
from logtriage.distributed.totals import global_aggregate
from logtriage.functions.times import HOUR_MS, epoch_millis, from_epoch_millis
from logtriage.keys import ATTEMPT_KEY


def queue_memory_usage(spans: DataFrame, history: DataFrame) -> DataFrame:
    """Return the container count, peak and mean memory, and peak excluding failed attempts, per queue and hour."""
    running_totals = running(
        materialize(_changes(_get_memory_allocations(spans, history))),
        ["pool"],
        ["ms"],
        sums={
            "total_mb": F.col("mb_change"),
            "sound_mb": F.col("sound_change"),
            "running": F.expr("begun - ended"),
        },
    )
    # Time-weighted usage: the opening total counts for the full hour, and each later delta for the rest of the hour.
    is_hour_start = f"pmod(ms, {HOUR_MS}) = 0"
    hour_offset_ms = f"pmod(ms, {HOUR_MS})"
    mb_ms = f"cast(if({is_hour_start}, total_mb, mb_change) AS decimal(20, 0)) * ({HOUR_MS} - int({hour_offset_ms}))"
    hourly = running_totals.groupBy(
        "pool.queue",
        from_epoch_millis(F.expr(f"ms - {hour_offset_ms}")).alias("hour_start"),
    ).agg(
        F.expr(f"sum(if({is_hour_start}, running, begun)) AS containers"),
        F.max("total_mb").alias("peak_mb"),
        from_epoch_millis(F.expr("min_by(ms, struct(-total_mb, ms))")).alias("peak_at"),
        F.max("sound_mb").alias("peak_without_failed_mb"),
        F.expr(f"double(sum({mb_ms})) / {HOUR_MS} AS mean_mb"),
    )
    return hourly.filter("containers > 0")


def _get_memory_allocations(spans: DataFrame, history: DataFrame) -> DataFrame:
    """Return allocations with positive memory and duration. Running containers end at the last logged timestamp.

    The queue is wrapped in a ``pool`` struct to make it a null-safe join key.
    """
    spans = materialize(spans)
    end_time = F.coalesce(
        "released_at",
        global_aggregate(spans, F.max(F.greatest("allocated_at", "released_at"))),
    )
    allocations = lookup(
        spans.filter("memory_mb > 0"),
        history.select(*ATTEMPT_KEY, "queue", "status"),
        ATTEMPT_KEY,
    ).select(
        F.struct("queue").alias("pool"),
        epoch_millis(F.col("allocated_at")).alias("from_ms"),
        epoch_millis(end_time).alias("until_ms"),
        "memory_mb",
        F.expr("if(status = 'failed', 0, memory_mb) AS sound_mb"),
    )
    return materialize(allocations.filter("from_ms < until_ms"))


def _changes(allocations: DataFrame) -> DataFrame:
    """Return the memory delta per pool and timestamp, both in total and excluding failed attempts."""
    events = allocations.selectExpr(
        "pool",
        "stack(2, from_ms, 1, until_ms, -1) AS (ms, step)",
        "memory_mb",
        "sound_mb",
    )
    first_hour = f"floor(from_ms / {HOUR_MS}) AS first"
    last_hour = f"floor((until_ms - 1) / {HOUR_MS}) AS last"
    hour_boundaries = (
        allocations.selectExpr("pool", first_hour, last_hour)
        .distinct()
        .selectExpr(
            "pool",
            f"explode(sequence(first * {HOUR_MS}, last * {HOUR_MS}, {HOUR_MS})) AS ms",
            "0",
            "0",
            "0",
        )
    )
    return (
        events.union(hour_boundaries)
        .groupBy("pool", "ms")
        .agg(
            F.expr("sum(step * memory_mb) AS mb_change"),
            F.expr("sum(step * sound_mb) AS sound_change"),
            F.expr("count_if(step > 0) AS begun"),
            F.expr("count_if(step < 0) AS ended"),
        )
    )
