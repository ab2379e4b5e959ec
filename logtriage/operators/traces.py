"""Extract stack traces from container logs into DataFrames. Only the first trace after each error marker is used."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize
from logtriage.distributed.joins import lookup
from logtriage.formats import ERROR_MARKERS, STRICT, Conventions
from logtriage.functions import traces
from logtriage.keys import ATTEMPT_KEY, CONTAINER_KEY
from logtriage.operators.containers import select_driver_logs, read_container_logs
from logtriage.operators.signals import signal_columns


def error_blocks(sections: DataFrame) -> DataFrame:
    """Return one row per container log and marker found. A block is ``complete`` if it includes the exception line."""
    return _explode_blocks(
        read_container_logs(sections, _error_blocks_column()), CONTAINER_KEY
    )


def complete_blocks(sections: DataFrame) -> DataFrame:
    return error_blocks(sections).filter("complete").drop("complete")


def exceptions_in_sections(sections: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return the ``error_type`` of every complete block in every section, without deduplicating container logs."""
    return (
        _explode_blocks(sections.select(*keep_cols, _error_blocks_column()), keep_cols)
        .filter("complete")
        .select(*keep_cols, "error_type")
    )


def user_frames(sections: DataFrame, conventions: Conventions = STRICT) -> DataFrame:
    """Return each complete block's user code line and the origin of the failing code above it in the stack trace."""
    logs = materialize(
        read_container_logs(
            sections,
            _error_blocks_column(),
            *signal_columns("app_name", conventions=conventions),
        )
    )
    app_names = select_driver_logs(logs, "app_name")
    blocks = _explode_blocks(logs, CONTAINER_KEY).filter("complete")
    candidates = blocks.withColumn(
        "frames", traces.extract_program_frames("block_text", conventions)
    )
    return (
        lookup(candidates, app_names, ATTEMPT_KEY, "left")
        .withColumn("frame", traces.find_user_frame("frames", "app_name"))
        .selectExpr(
            *CONTAINER_KEY,
            "marker",
            "error_type",
            "frame.frame_kind",
            "frame.code_line",
            "coalesce(frame.origin, 'unknown') AS origin",
        )
    )


def _error_blocks_column() -> Column:
    blocks = [
        F.struct(
            F.lit(name).alias("marker"),
            traces.extract_error_block("log_text", marker).alias("block_text"),
        )
        for name, marker in ERROR_MARKERS.items()
    ]
    return F.array(*blocks).alias("blocks")


def _explode_blocks(logs: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    blocks = logs.select(*keep_cols, F.inline_outer("blocks")).filter(
        "block_text IS NOT NULL"
    )
    is_complete = F.col("block_text").contains("\n").alias("complete")
    return blocks.select(
        *keep_cols,
        "marker",
        is_complete,
        traces.error_type("block_text").alias("error_type"),
        "block_text",
    )
