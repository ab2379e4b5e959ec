"""Queries that analyze individual stack traces and group them by underlying bug."""

from pyspark.sql import DataFrame, SparkSession

from logtriage.analytics import bugs, reach
from logtriage.distributed.checkpoints import new_work_dir
from logtriage.jobs.ingest import ingest_exception_sketches
from logtriage.keys import CONTAINER_KEY
from logtriage.operators import traces
from logtriage.plans.inputs import Inputs


def get_error_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first stack trace after each error marker in every container log."""
    return traces.error_blocks(Inputs(spark, data_dir).sections)


def get_exception_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exception type of each stack trace that is long enough to contain one."""
    return _get_complete_blocks(spark, data_dir).drop("block_text")


def user_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user code line in each stack trace and the origin of the failing code above it."""
    return traces.user_frames(Inputs(spark, data_dir).sections)


def get_error_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stack trace by whether the user code called into Spark, Scala or unknown code."""
    return user_frames(spark, data_dir).select(*CONTAINER_KEY, "marker", "origin")


def root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each stack trace's innermost cause, which the report does not include."""
    return bugs.root_causes(_get_complete_blocks(spark, data_dir))


def trace_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stack traces by exception and top frames, so each bug appears once with its impact."""
    return bugs.trace_signatures(_get_complete_blocks(spark, data_dir))


def estimate_frequent_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code locations that account for at least 0.5% of all stack frames, with approximate counts."""
    return bugs.find_frequent_frames(_get_complete_blocks(spark, data_dir))


def find_near_duplicate_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate stack traces as candidates for duplicate bugs."""
    return bugs.find_similar_traces(_get_complete_blocks(spark, data_dir))


def cluster_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate stack traces into connected components, so variants of a bug are triaged together."""
    return bugs.cluster_trace_shapes(_get_complete_blocks(spark, data_dir))


def estimate_affected_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate how many applications each exception affects, per day and overall, from stored daily sketches."""
    output_dir = output_dir or new_work_dir(spark, "sketches")
    return reach.affected_applications(
        ingest_exception_sketches(Inputs(spark, data_dir).records, output_dir)
    )


def _get_complete_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return traces.complete_blocks(Inputs(spark, data_dir).sections)
