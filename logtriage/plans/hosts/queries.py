"""Queries for faulty hosts, lost nodes, host load and memory wasted by failed attempts."""

from pyspark.sql import DataFrame, SparkSession

from logtriage.analytics import exclusions, hosts, incidents, occupancy, quality, queues
from logtriage.distributed.checkpoints import materialize
from logtriage.functions.times import HOUR_MS
from logtriage.operators import events, history
from logtriage.operators.containers import select_driver_logs
from logtriage.plans.inputs import ClusterInputs, Inputs


def missing_logs_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hosts whose container logs are missing from the aggregated log."""
    inputs = Inputs(spark, data_dir)
    events_df = events.rm_events(
        inputs.lines, events.get_report_formats("allocation", "end", "exit")
    )
    return quality.missing_logs_by_host(
        events_df, inputs.sections, inputs.table("cluster_nodes")
    )


def wasted_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the memory-time allocated to failed attempts by user and error category."""
    inputs = ClusterInputs(spark, data_dir)
    spans, diagnoses = inputs.both("spans", "diagnoses")
    return hosts.wasted_memory(spans, inputs.history, diagnoses)


def queue_memory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly memory usage per queue and how much lower the peak would be without failed attempts."""
    inputs = ClusterInputs(spark, data_dir)
    return queues.queue_memory_usage(inputs.spans, inputs.history)


def host_blame_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each host's executor blame rate with the cluster-wide rate."""
    inputs = Inputs(spark, data_dir)
    executors = hosts.flag_blamed_executors(inputs.placements, inputs.blamed)
    return hosts.host_blame_rates(executors, inputs.table("cluster_nodes"))


def host_fault_scores(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Fit a blame rate per program and a multiplier per host to separate host faults from program faults."""
    inputs = Inputs(spark, data_dir)
    executors = hosts.flag_blamed_executors(inputs.placements, inputs.blamed)
    return hosts.host_fault_scores(
        executors, select_driver_logs(inputs.clues, "app_name"), iterations
    )


def host_exclusion_backtest(
    spark: SparkSession,
    data_dir: str,
    blame_threshold: int = 2,
    lookback_hours: int = 72,
    exclusion_hours: int = 48,
) -> DataFrame:
    """Backtest excluding repeatedly blamed hosts, returning the exclusion periods and blocked executor counts."""
    policy = exclusions.ExclusionPolicy(
        blame_threshold, lookback_hours * HOUR_MS, exclusion_hours * HOUR_MS
    )
    spans, blamed = ClusterInputs(spark, data_dir).both("spans", "blamed")
    return exclusions.compute_host_exclusions(
        hosts.flag_blamed_executors(spans, blamed), policy
    )


def node_loss_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each lost node, report the containers running on it and the attempts that failed soon after."""
    inputs = ClusterInputs(spark, data_dir)
    return occupancy.node_loss_impact(
        occupancy.get_node_losses(inputs.events), inputs.spans, inputs.history
    )


def host_load_at_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the host load at the time each blamed executor ended."""
    inputs = ClusterInputs(spark, data_dir)
    spans, blamed = inputs.both("spans", "blamed")
    return occupancy.host_load_at_failure(blamed, spans, inputs.table("cluster_nodes"))


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed attempts into incidents when they are close in time and connected through shared hosts."""
    events_df = materialize(Inputs(spark, data_dir).events)
    return incidents.failure_incidents(
        history.attempt_history(events_df),
        events.filter_by_kind(events_df, "allocation"),
    )
