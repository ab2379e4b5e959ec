"""Group failures into incidents when they occur on the same hosts at about the same time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize
from logtriage.distributed.components import with_component
from logtriage.distributed.joins import lookup
from logtriage.functions.ids import attempt_label
from logtriage.functions.times import MINUTE_MS, millis_to_interval, time_bucket
from logtriage.keys import ATTEMPT_KEY
from logtriage.operators.history import failed


def failure_incidents(
    history: DataFrame, allocations: DataFrame, max_gap_ms: int = MINUTE_MS
) -> DataFrame:
    """Assign each failed attempt to an ``incident``, labelled with the incident's smallest attempt key.

    Two failures are linked if they share a host and end at most ``max_gap_ms`` apart. An incident is a connected
    component of the resulting graph.
    """
    failures = materialize(
        failed(history)
        .filter("ended_at IS NOT NULL")
        .select(*ATTEMPT_KEY, "ended_at", F.struct(*ATTEMPT_KEY).alias("failure"))
    )
    host_failures = lookup(
        allocations.select(*ATTEMPT_KEY, "host").distinct(), failures, ATTEMPT_KEY
    )
    members = with_component(
        failures, "failure", _build_failure_edges(host_failures, max_gap_ms)
    )
    incidents = members.groupBy("component").agg(
        F.count("*").alias("incident_attempts"),
        F.min("ended_at").alias("first_failed_at"),
        F.max("ended_at").alias("last_failed_at"),
    )
    return lookup(members, incidents, ["component"]).select(
        *ATTEMPT_KEY,
        attempt_label(F.col("component")).alias("incident"),
        "incident_attempts",
        "first_failed_at",
        "last_failed_at",
    )


def _build_failure_edges(host_failures: DataFrame, max_gap_ms: int) -> DataFrame:
    """Build about one edge per failure and host, preserving the connected components of the full graph.

    Each host's failures are grouped into time buckets of ``max_gap_ms``. Failures in a bucket are all linked, so each
    gets an edge to the bucket's smallest key. Other links only span adjacent buckets, which need a single edge if their
    closest failures are linked.
    """
    bucket = time_bucket(F.col("ended_at"), max_gap_ms).alias("slot")
    bucketed = materialize(host_failures.select("host", bucket, "failure", "ended_at"))
    buckets = bucketed.groupBy("host", "slot").agg(
        F.min("failure").alias("lowest"),
        F.min("ended_at").alias("first_end"),
        F.max("ended_at").alias("last_end"),
    )
    intra_bucket_edges = lookup(bucketed, buckets, ["host", "slot"]).selectExpr(
        "failure AS a", "lowest AS b"
    )
    prev_buckets = buckets.selectExpr(
        "host",
        "slot + 1 AS slot",
        "lowest AS earlier_lowest",
        "last_end AS earlier_end",
    )
    within_max_gap = F.col("first_end") - F.col("earlier_end") <= millis_to_interval(
        max_gap_ms
    )
    linked_buckets = buckets.join(prev_buckets, ["host", "slot"]).filter(within_max_gap)
    return intra_bucket_edges.union(linked_buckets.select("lowest", "earlier_lowest"))
