"""Staged writes, so that a failed run never destroys the last successful run's result.

Each result has its own named folder in the caller's output directory. It is first written under ``_staged`` and is
renamed into place only once complete. The previous version moves to ``_replaced``, where it stays until its owner
expires it. Other contents of the output directory are left untouched.

The swap takes two renames, which are instant on HDFS and local disks. A process killed between them leaves both
versions intact in those two folders, and neither may be expired until ``recover_interrupted_swaps`` or the result's
next run has published the newer one. Concurrent writes to the same result are not supported.
"""

import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from logtriage.sources.files import Folder

_STAGING_DIR = "_staged"
_BACKUP_DIR = "_replaced"
# Results are stored directly in the output directory or, like archive loads, nested up to two levels deeper.
_DEPTH_GLOBS = ("", "*/", "*/*/")


class SwapPaths(NamedTuple):
    """The paths of a result's new and previous versions between the two renames."""

    staged: str
    replaced: str


def publish(
    spark: SparkSession, output_dir: str, name: str, write: Callable[[str], None]
) -> str:
    """Call ``write`` on a staging folder, rename it to ``<output_dir>/<name>`` on success, and return that path."""
    output = Folder(spark, output_dir)
    if interrupted_swap := find_interrupted_swaps(output).get(name):
        output.rename(interrupted_swap.staged, name)
    version = f"{name}.{datetime.now(UTC):%Y%m%dT%H%M%S}.{uuid.uuid4().hex[:8]}"
    staged = f"{_STAGING_DIR}/{version}"
    replaced = f"{_BACKUP_DIR}/{version}"
    write(output / staged)
    try:
        if output.exists(name):
            output.rename(name, replaced)
        output.rename(staged, name)
    finally:
        if not output.exists(name) and output.exists(replaced):
            output.rename(replaced, name)
    return output / name


def find_interrupted_swaps(
    output: Folder, depth_globs: Sequence[str] = ("",)
) -> dict[str, SwapPaths]:
    """Return the swaps, keyed by result name, that backed up the old version but did not publish the new one."""
    swaps = {}
    for staged in (
        path
        for prefix in depth_globs
        for path in output.glob(f"{prefix}{_STAGING_DIR}/*")
    ):
        parent, _, version = staged.rpartition(f"{_STAGING_DIR}/")
        name = parent + version.rsplit(".", 2)[0]
        replaced = f"{parent}{_BACKUP_DIR}/{version}"
        if output.exists(replaced) and not output.exists(name):
            swaps[name] = SwapPaths(staged, replaced)
    return swaps


def recover_interrupted_swaps(spark: SparkSession, output_dir: str) -> list[str]:
    """Publish the staged results of interrupted swaps and return their paths. No run may be in progress."""
    output = Folder(spark, output_dir)
    swaps = find_interrupted_swaps(output, _DEPTH_GLOBS)
    for name, swap in swaps.items():
        output.rename(swap.staged, name)
    return [output / name for name in swaps]


def unpublished_folders(spark: SparkSession, output_dir: str) -> list[str]:
    """List the backup and staging folders not needed for recovery. This includes those of runs still in progress."""
    output = Folder(spark, output_dir)
    names = [
        name
        for prefix in _DEPTH_GLOBS
        for name in output.glob(f"{prefix}{{{_STAGING_DIR},{_BACKUP_DIR}}}/*")
    ]
    recovery_paths = {
        name
        for swap in find_interrupted_swaps(output, _DEPTH_GLOBS).values()
        for name in swap
    }
    return [output / name for name in names if name not in recovery_paths]


def write_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and return the stored rows. ``df`` may read from the table that it replaces."""
    path = publish(
        df.sparkSession, output_dir, name, df.write.partitionBy(*partition_by).parquet
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_report(blocks: DataFrame, output_dir: str, name: str = "report") -> str:
    """Write ``report_blocks`` as text, in order, and return the folder. Its files, sorted by name, form the report."""
    # Strip each block's final newline, because the writer appends one to every row.
    text_df = blocks.selectExpr("left(block_text, length(block_text) - 1)")
    return publish(
        blocks.sparkSession,
        output_dir,
        name,
        text_df.write.option("lineSep", "\n").text,
    )
