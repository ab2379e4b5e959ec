"""Checkpointing of intermediate results to shared storage, so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"
RUN_PREFIX = "logtriage-run-"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    If none is configured, local sessions fall back to a temporary directory and other sessions raise an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="logtriage-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def get_run_dir(spark: SparkSession) -> str:
    """Return the directory for this Spark application's intermediate tables. Names sort by application start time."""
    sc = spark.sparkContext
    start_time = datetime.fromtimestamp(sc.startTime / 1000, UTC)
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{RUN_PREFIX}{start_time:%Y%m%dT%H%M%S}-{sc.applicationId}"


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's run directory (see ``get_run_dir``)."""
    return f"{get_run_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that downstream consumers do not each reparse the logs."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` as Parquet, giving downstream plans accurate size statistics and column pruning.

    Use this instead of ``materialize`` in loops: a checkpoint inherits its plan's size estimate, which every
    subsequent join multiplies.
    """
    path = new_work_dir(df.sparkSession, "table")
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
