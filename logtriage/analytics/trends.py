"""Failure trends over time.

The window functions here run over daily, hourly or half-hourly aggregates, so partition size is bounded by the time
range rather than the data volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtriage.distributed.joins import lookup
from logtriage.distributed.ordered import number_rows, running
from logtriage.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    millis_to_interval,
    from_epoch_millis,
    millis_between,
    time_bucket,
)
from logtriage.keys import APPLICATION_KEY, ATTEMPT_KEY
from logtriage.operators.history import JOB_KEY, failed, finished, with_category


def daily_failure_trend(history: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Count failures per day and category, with their share of that day's ended attempts and a rolling 7-day total."""
    daily = (
        with_category(finished(history).filter("ended_at IS NOT NULL"), diagnoses)
        .groupBy(F.col("ended_at").cast("date").alias("end_date"), "category")
        .agg(
            F.count("*").alias("ended"),
            F.expr("count_if(status = 'failed') AS failures"),
        )
    )
    rolling_7d_window = (
        Window.partitionBy("category")
        .orderBy(F.unix_date("end_date"))
        .rangeBetween(-6, 0)
    )
    return daily.select(
        "end_date",
        "category",
        "failures",
        (F.col("failures") / F.sum("ended").over(Window.partitionBy("end_date"))).alias(
            "share_of_ended"
        ),
        F.sum("failures").over(rolling_7d_window).alias("failures_7d"),
    ).filter("failures > 0")


def failure_spikes(
    history: DataFrame, diagnoses: DataFrame, min_failures: int = 3, factor: int = 4
) -> DataFrame:
    """Count failures per exception and hour. A ``spike`` exceeds ``factor`` times the mean of the previous 24 hours."""
    hourly = (
        failed(history)
        .filter("ended_at IS NOT NULL")
        .join(diagnoses, ATTEMPT_KEY)
        .groupBy("exception", time_bucket(F.col("ended_at"), HOUR_MS).alias("hour_no"))
        .agg(F.count("*").alias("failures"))
    )
    previous_24h_window = (
        Window.partitionBy("exception").orderBy("hour_no").rangeBetween(-24, -1)
    )
    failures = F.col("failures")
    return hourly.select(
        "exception",
        from_epoch_millis(F.col("hour_no") * HOUR_MS).alias("hour_start"),
        failures,
        F.coalesce(F.sum(failures).over(previous_24h_window), F.lit(0)).alias(
            "previous_24h"
        ),
    ).withColumn(
        "spike",
        (failures >= min_failures) & (24 * failures > factor * F.col("previous_24h")),
    )


def failure_streaks(runs: DataFrame) -> DataFrame:
    """Return each job's streaks of consecutive failures and recovery times. ``runs`` comes from ``history.job_runs``."""
    ended = runs.filter("ended_at IS NOT NULL").selectExpr(
        *JOB_KEY, "ended_at", *ATTEMPT_KEY, "int(status = 'succeeded') AS success"
    )
    with_success_count = running(
        ended, JOB_KEY, ["ended_at", *ATTEMPT_KEY], sums={"successes": F.col("success")}
    )
    # Gaps and islands: a streak's failures and the success that ends it share the same number of prior successes.
    streaks = (
        with_success_count.groupBy(
            *JOB_KEY, F.expr("successes - success").alias("earlier_successes")
        )
        .agg(
            F.expr("count_if(success = 0) AS failures"),
            F.expr("min(ended_at) FILTER (WHERE success = 0) AS first_failed_at"),
            F.expr("max(ended_at) FILTER (WHERE success = 0) AS last_failed_at"),
            F.expr("min(ended_at) FILTER (WHERE success = 1) AS recovered_at"),
        )
        .filter("failures > 0")
    )
    return number_rows(streaks, JOB_KEY, ["earlier_successes"], "streak_no").select(
        *JOB_KEY,
        F.col("streak_no").cast("int"),
        "failures",
        "first_failed_at",
        "last_failed_at",
        "recovered_at",
        millis_between(F.col("first_failed_at"), F.col("recovered_at")).alias(
            "recovery_ms"
        ),
    )


def detect_failure_bursts(
    failures: DataFrame, gap_ms: int = 30 * MINUTE_MS, min_failures: int = 3
) -> DataFrame:
    """Sessionize each user's failures into bursts in which consecutive failures end less than ``gap_ms`` apart.

    ``failures`` has one row per attempt with ``user_name`` and ``ended_at``, and is read twice. Failures in the same
    ``gap_ms``-wide time bucket always share a burst, so the window runs over non-empty buckets rather than attempts.
    """
    bucketed = failures.withColumn("slot", time_bucket(F.col("ended_at"), gap_ms))
    user_window = Window.partitionBy("user_name").orderBy("slot")
    continues_burst = F.col("first_end") - F.lag("last_end").over(
        user_window
    ) < millis_to_interval(gap_ms)
    buckets = (
        bucketed.groupBy("user_name", "slot")
        .agg(F.min("ended_at").alias("first_end"), F.max("ended_at").alias("last_end"))
        .withColumn("opens_burst", F.when(continues_burst, 0).otherwise(1))
        .select(
            "user_name",
            "slot",
            F.sum("opens_burst").over(user_window).alias("burst_no"),
        )
    )
    return (
        lookup(bucketed, buckets, ["user_name", "slot"])
        .groupBy("user_name", "burst_no")
        .agg(
            F.min("ended_at").alias("first_failed_at"),
            F.max("ended_at").alias("last_failed_at"),
            F.count("*").alias("failures"),
            F.count_distinct(*APPLICATION_KEY).alias("applications"),
        )
        .filter(F.col("failures") >= min_failures)
        .drop("burst_no")
    )
