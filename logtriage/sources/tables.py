"""Readers for collected logs and their auxiliary tables, stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "rm_log": "line_id bigint, log_file string, arrived_at timestamp_ntz, value string",
    "container_records": "record_id bigint, log_file string, arrived_at timestamp_ntz, value string",
    "log_dumps": "dump_id bigint, log_file string, arrived_at timestamp_ntz, content string",
    "report_requests": "request_id bigint, requested_at timestamp_ntz, range_start bigint, range_end bigint",
    "triage_labels": "label_id bigint, attempt_id string, category int, labeled_at timestamp_ntz",
    "cluster_nodes": "host string, rack string, memory_mb int",
    "known_issues": "issue_id bigint, team string, phrase string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, source_dir: str, name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream table ``name`` from the Parquet files that a collector adds to ``source_dir``, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(source_dir)
