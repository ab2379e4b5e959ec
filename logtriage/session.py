"""SparkSession builder with recommended settings for these jobs. The jobs also run on any other session."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # At the default size of 4,096 rows, a batch of container logs can use gigabytes of memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Let Spark delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Avoid recompiling for every load or batch: each generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keep streaming state off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs do not serve a web UI; use the event log to inspect a run.
    "spark.ui.enabled": "false",
}


def create_session_builder(app_name: str = "logtriage") -> SparkSession.Builder:
    """The master, the executors and ``spark.checkpoint.dir`` are left to ``spark-submit`` or to the caller."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)
