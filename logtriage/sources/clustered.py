"""Parquet tables clustered by application, so that a range query reads only the relevant files.

A load's rows are partitioned across write tasks by contiguous ranges of application IDs and sorted by key. Adaptive
query execution sizes those tasks, so small applications share a file and a very large one is split across many. Each
load also stores a small *file index* of the applications in each file. Reads use this index to prune files; within the
remaining files, Parquet statistics skip the row groups of other applications.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtriage.keys import FIRST_APP_ID, LAST_APP_ID
from logtriage.sources.files import Folder
from logtriage.sources.sinks import find_interrupted_swaps, publish

_APPLICATIONS_PER_RUN = 32
_ROW_GROUP_BYTES = 8 * 1024 * 1024
_FILE_INDEX_PATH = "_directory/applications"
_FILE_INDEX_SCHEMA = "file string, first_app int, last_app int"
_VERSION_PREFIX = "_directory/version-"


class ClusteredTable:
    """A clustered table at ``path``, partitioned into folders ``load=<n>/<partition_column>=<value>``.

    Any Parquet reader can read the full table. ``schema`` defines the columns that ``read`` returns.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_column: str
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._folder_column = partition_column

    def write(
        self, load_no: int, df: DataFrame, sort_columns: Sequence[str]
    ) -> DataFrame:
        """Add a load, or replace the load with that number in one step, and return its stored rows.

        ``sort_columns`` orders the rows within each ``app_id``. Rows with a null ``app_id`` match no range.
        """
        load = f"load={load_no:d}"
        app_range = F.expr(f"app_id DIV {_APPLICATIONS_PER_RUN}")
        rebalanced_df = (
            df.withColumn("_run", app_range).hint("rebalance", "_run").drop("_run")
        )
        clustered_df = rebalanced_df.sortWithinPartitions(
            self._folder_column, "app_id", *sort_columns
        )

        def write_files_and_index(path: str) -> None:
            writer = clustered_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
            writer.partitionBy(self._folder_column).parquet(path)
            stored_df = self._spark.read.schema(df.schema).parquet(path)
            file = F.expr(
                f"'{load}/' || substring_index(_metadata.file_path, '/', -2) AS file"
            )
            file_index = stored_df.groupBy(file, app_range).agg(
                F.min("app_id").alias("first_app"), F.max("app_id").alias("last_app")
            )
            file_index.select("file", "first_app", "last_app").write.parquet(
                f"{path}/{_FILE_INDEX_PATH}"
            )
            Folder(self._spark, path).write_text(_VERSION_PREFIX + uuid.uuid4().hex, "")

        path = publish(self._spark, self._folder.path, load, write_files_and_index)
        return self._spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def read(
        self, first_app: int = FIRST_APP_ID, last_app: int = LAST_APP_ID
    ) -> DataFrame:
        """Read the rows whose ``app_id`` is in the inclusive range, across all loads."""
        self._require_all_loads()
        is_full_scan = first_app <= FIRST_APP_ID and last_app >= LAST_APP_ID
        paths = (
            [self._folder.path]
            if is_full_scan
            else self._files_holding(first_app, last_app)
        )
        return self._scan(*paths).filter(F.col("app_id").between(first_app, last_app))

    def read_load(self, load_no: int) -> DataFrame:
        return self._scan(self._folder / f"load={load_no:d}")

    def read_unclustered(self) -> DataFrame:
        """Read the rows with a null ``app_id``, across all loads."""
        self._require_all_loads()
        return self._scan(self._folder.path).filter("app_id IS NULL")

    def versions(self) -> dict[int, str]:
        """Map each load number to a version string that changes whenever the load is replaced."""
        self._require_all_loads()
        markers = [
            name.split(f"/{_VERSION_PREFIX}")
            for name in self._folder.glob(f"load=*/{_VERSION_PREFIX}*")
        ]
        return {int(load.removeprefix("load=")): version for load, version in markers}

    def _scan(self, *paths: str) -> DataFrame:
        return (
            self._spark.read.schema(self._schema)
            .option("basePath", self._folder.path)
            .parquet(*paths)
            .drop("load")
        )

    def _require_all_loads(self) -> None:
        if missing := find_interrupted_swaps(self._folder):
            raise OSError(
                f"{self._folder.path} lacks {', '.join(missing)}, which a run was replacing; see 'recover'."
            )

    def _files_holding(self, first_app: int, last_app: int) -> list[str]:
        """Return the files that overlap the application ID range.

        This collects at most the table's file list, which Spark would otherwise build on the driver anyway.
        """
        file_index = self._spark.read.schema(_FILE_INDEX_SCHEMA).parquet(
            self._folder / f"load=*/{_FILE_INDEX_PATH}"
        )
        overlapping = file_index.filter(
            (F.col("last_app") >= first_app) & (F.col("first_app") <= last_app)
        )
        return [
            self._folder / file
            for (file,) in overlapping.select("file").distinct().collect()
        ]
