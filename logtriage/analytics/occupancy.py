"""Point-in-time host occupancy.

Joining timestamps to containers on host would pair every timestamp with every container of a busy host. Instead, each
container increments a running sum when it starts and decrements it when it ends, and the sum is read at each timestamp.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.bloom import might_match
from logtriage.distributed.checkpoints import materialize
from logtriage.distributed.joins import lookup
from logtriage.distributed.ordered import running
from logtriage.functions.times import (
    DAY_MS,
    MINUTE_MS,
    millis_to_interval,
    parse_rm_time,
    time_bucket,
)
from logtriage.keys import ATTEMPT_KEY, CONTAINER_KEY
from logtriage.operators.events import filter_by_kind
from logtriage.operators.history import failed


def get_node_losses(events: DataFrame) -> DataFrame:
    """Return the distinct ``host`` and ``lost_at`` pairs in ``history.cluster_events``."""
    losses = filter_by_kind(events, "node_loss").select(
        "host", parse_rm_time("event_time").alias("lost_at")
    )
    return losses.filter("lost_at IS NOT NULL").distinct()


def host_load_at_failure(
    blamed: DataFrame, spans: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the host's container count and memory when each blamed executor ended, counting containers ending then."""
    spans = materialize(
        spans.withColumn("memory_mb", F.coalesce("memory_mb", F.lit(0)))
    )
    deltas = (
        spans.selectExpr(
            "host",
            "memory_mb",
            "stack(2, allocated_at, 1, released_at, -1) AS (moment, step)",
        )
        .filter("moment IS NOT NULL")
        .groupBy("host", "moment")
        .agg(
            F.sum("step").alias("container_change"),
            F.expr("sum(step * memory_mb) AS memory_change"),
            F.expr("count_if(step < 0) AS containers_ending"),
            F.expr("sum(if(step < 0, memory_mb, 0)) AS memory_ending"),
        )
    )
    host_load = running(
        deltas,
        ["host"],
        ["moment"],
        sums={
            "containers_after": F.col("container_change"),
            "memory_after": F.col("memory_change"),
        },
    ).selectExpr(
        "host",
        "moment AS failed_at",
        "containers_after + containers_ending AS running_containers",
        "memory_after + memory_ending AS used_mb",
    )
    failures = (
        blamed.selectExpr(*ATTEMPT_KEY, "executor_no AS container_no")
        .join(spans, CONTAINER_KEY)
        .selectExpr(*ATTEMPT_KEY, "host", "released_at AS failed_at")
    )
    host_capacity = nodes.filter("memory_mb > 0").select("host", "memory_mb")
    return lookup(
        failures.join(host_load, ["host", "failed_at"]), host_capacity, ["host"], "left"
    ).selectExpr(
        *ATTEMPT_KEY,
        "host",
        "failed_at",
        "running_containers",
        "used_mb",
        "used_mb / memory_mb AS used_share",
    )


def node_loss_impact(
    losses: DataFrame,
    spans: DataFrame,
    history: DataFrame,
    failure_window_ms: int = 10 * MINUTE_MS,
) -> DataFrame:
    """Count the containers and attempts on each lost node, and the attempts failing within ``failure_window_ms``."""
    losses = materialize(losses)
    lost_host_spans = lookup(
        _filter_spans_near_losses(spans, losses),
        losses.select("host").distinct(),
        ["host"],
        "left_semi",
    )
    enriched_spans = lookup(
        lost_host_spans,
        failed(history).select(*ATTEMPT_KEY, "ended_at"),
        ATTEMPT_KEY,
        "left",
    )
    count_cols = ["containers", "attempts", "failed_soon"]
    deltas = (
        _compute_occupancy_deltas(enriched_spans, failure_window_ms)
        .unionByName(
            losses.selectExpr("host", "lost_at AS moment", "TRUE AS is_loss"),
            allowMissingColumns=True,
        )
        .groupBy("host", "moment")
        .agg(
            F.bool_or("is_loss").alias("is_loss"),
            *[
                F.expr(f"coalesce(sum({name}_change), 0) AS {name}_change")
                for name in count_cols
            ],
        )
    )
    totals = running(
        deltas,
        ["host"],
        ["moment"],
        sums={name: F.col(f"{name}_change") for name in count_cols},
    )
    return totals.filter("is_loss").selectExpr("host", "moment AS lost_at", *count_cols)


def _filter_spans_near_losses(spans: DataFrame, losses: DataFrame) -> DataFrame:
    """Prefilter to a superset of the spans running when their host was lost; other spans do not affect the counts.

    A container that starts and ends on the same day can only overlap a loss on that day. The host is also filtered
    separately, so Spark can push that predicate below the joins that find each container's end time.
    """
    lost_host_spans = spans.filter(might_match(losses.select("host")))
    loss_days = losses.select(
        "host", time_bucket(F.col("lost_at"), DAY_MS).alias("day")
    )
    first_day = time_bucket(F.col("allocated_at"), DAY_MS)
    last_day = time_bucket(F.col("released_at"), DAY_MS)
    return lost_host_spans.filter(
        ~first_day.eqNullSafe(last_day)
        | might_match(loss_days, F.col("host"), first_day)
    )


def _compute_occupancy_deltas(spans: DataFrame, failure_window_ms: int) -> DataFrame:
    """Compute the timestamped deltas that each attempt contributes to its host's counts.

    An attempt is present on a host while at least one of its containers runs there. Its failure window (``doom``) runs
    from ``failure_window_ms`` before the failure up to and including the millisecond of the failure.
    """
    ended_at = F.col("ended_at")
    delta_structs = F.array(
        _delta_struct(F.col("allocated_at"), containers=1),
        _delta_struct(F.col("released_at"), containers=-1),
        _delta_struct(ended_at - millis_to_interval(failure_window_ms), doom=1),
        _delta_struct(ended_at + millis_to_interval(1), doom=-1),
    )
    deltas = (
        spans.select("host", *ATTEMPT_KEY, F.inline(delta_structs))
        .filter("moment IS NOT NULL")
        .groupBy("host", *ATTEMPT_KEY, "moment")
        .agg(
            F.sum("containers_change").alias("containers_change"),
            F.sum("doom_change").alias("doom_change"),
        )
    )
    totals = running(
        deltas,
        ["host", *ATTEMPT_KEY],
        ["moment"],
        sums={"containers": F.col("containers_change"), "doom": F.col("doom_change")},
    )
    is_present = "containers > 0"
    was_present = "containers - containers_change > 0"
    is_in_window = "doom > 0"
    was_in_window = "doom - doom_change > 0"
    return totals.selectExpr(
        "host",
        "moment",
        "containers_change",
        f"int({is_present}) - int({was_present}) AS attempts_change",
        f"int({is_present} AND {is_in_window}) - int({was_present} AND {was_in_window}) AS failed_soon_change",
    )


def _delta_struct(timestamp: Column, containers: int = 0, doom: int = 0) -> Column:
    deltas = F.lit(containers).alias("containers_change"), F.lit(doom).alias(
        "doom_change"
    )
    return F.struct(timestamp.alias("moment"), *deltas)
