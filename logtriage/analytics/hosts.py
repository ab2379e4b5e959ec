"""Faulty host detection and the resource cost of failures.

``placements`` and ``spans`` come from ``operators.history``. ``blamed`` has the attempt key and ``executor_no`` of
each failure attributed to an executor. ``nodes`` is the host list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize, materialize_as_table
from logtriage.distributed.joins import lookup
from logtriage.distributed.totals import global_aggregate
from logtriage.functions.times import HOUR_MS, millis_between
from logtriage.keys import ATTEMPT_KEY, CONTAINER_KEY
from logtriage.operators.history import failed, with_category

_MB_PER_GB = 1024
_ITERATIONS_PER_CHECKPOINT = 2


def flag_blamed_executors(placements: DataFrame, blamed: DataFrame) -> DataFrame:
    """Return executor placements (all containers but the first) with an ``is_blamed`` flag."""
    blame_flags = blamed.selectExpr(
        *ATTEMPT_KEY, "executor_no AS container_no", "TRUE AS is_blamed"
    )
    return (
        placements.filter("container_no > 1")
        .join(blame_flags, CONTAINER_KEY, "left")
        .fillna({"is_blamed": False})
    )


def host_blame_rates(executors: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each host's executor blame rate and its z-score against the cluster-wide rate."""
    hosts = materialize(_count_blamed_executors(executors, "host"))
    cluster_rate = global_aggregate(
        hosts, F.try_divide(F.sum("blamed"), F.sum("executors"))
    )
    return (
        hosts.withColumn("p", cluster_rate)
        .join(nodes.select("host", "rack"), "host", "left")
        .selectExpr(
            "host",
            "rack",
            "executors",
            "blamed",
            "blamed / executors AS blame_rate",
            "try_divide(blamed - executors * p, sqrt(executors * p * (1 - p))) AS z_score",
        )
    )


def host_fault_scores(
    executors: DataFrame, programs: DataFrame, iterations: int = 10
) -> DataFrame:
    """Estimate each host's ratio of observed to expected blame, controlling for the programs that ran on it.

    An executor's blame rate is modelled as its program's rate times its host's factor. Rates and factors are fitted
    alternately on the counts per host and program. Add-one smoothing of the observed and expected counts keeps hosts
    with little data near 1.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    with_app_name = lookup(
        executors,
        programs.filter("app_name IS NOT NULL").select(*ATTEMPT_KEY, "app_name"),
        ATTEMPT_KEY,
    )
    host_app_counts = materialize_as_table(
        _count_blamed_executors(with_app_name, "host", "app_name")
    )
    weighted = host_app_counts.withColumn("fault_factor", F.lit(1.0))
    for iteration in range(1, iterations + 1):
        rates = weighted.groupBy("app_name").agg(
            F.expr("sum(blamed) / sum(executors * fault_factor) AS rate")
        )
        hosts = (
            lookup(host_app_counts, rates, ["app_name"])
            .groupBy("host")
            .agg(
                F.sum("executors").alias("executors"),
                F.sum("blamed").alias("blamed"),
                F.expr("sum(executors * rate) AS expected_blamed"),
            )
            .withColumn("fault_factor", F.expr("(blamed + 1) / (expected_blamed + 1)"))
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
            hosts = materialize_as_table(hosts)
        weighted = lookup(
            host_app_counts, hosts.select("host", "fault_factor"), ["host"]
        )
    return hosts


def wasted_memory(
    spans: DataFrame, history: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Sum the memory allocated to failed attempts, in GB-hours per user and category."""
    failures = with_category(
        failed(history)
        .filter("user_name IS NOT NULL")
        .select(*ATTEMPT_KEY, "user_name"),
        diagnoses,
    )
    hours = millis_between(F.col("allocated_at"), F.col("released_at")) / HOUR_MS
    usage = materialize(
        lookup(
            spans.filter("memory_mb IS NOT NULL AND released_at IS NOT NULL"),
            failures,
            ATTEMPT_KEY,
        )
        .groupBy("user_name", "category")
        .agg(
            F.count_distinct(*ATTEMPT_KEY).alias("attempts"),
            F.count("*").alias("containers"),
            F.sum(F.col("memory_mb") / _MB_PER_GB * hours).alias("gb_hours"),
        )
    )
    return usage.withColumn(
        "share_of_waste",
        F.try_divide("gb_hours", global_aggregate(usage, F.sum("gb_hours"))),
    )


def _count_blamed_executors(executors: DataFrame, *group_cols: str) -> DataFrame:
    return executors.groupBy(*group_cols).agg(
        F.count("*").alias("executors"), F.count_if("is_blamed").alias("blamed")
    )
