"""Append-only and running-count live tables, which need only Spark's built-in streaming state.

Duplicates can arrive arbitrarily late, so deduplication state never expires. Use the RocksDB state store to hold it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from logtriage.operators.containers import parse_container_sections
from logtriage.operators.events import EVENT_COLUMNS, EVENT_SCHEMA, rm_events
from logtriage.operators.traces import exceptions_in_sections
from logtriage.sources.batches import KeyedTable
from logtriage.streaming.live import LiveTable


class LiveEvents(LiveTable):
    """Events parsed from ResourceManager log lines, deduplicated across redeliveries."""

    inputs = ("rm_log",)

    def read(self) -> DataFrame:
        return self.spark.read.schema(f"line_id bigint, {EVENT_SCHEMA}").parquet(
            f"{self.folder}/events"
        )

    def _writers(self, lines: DataFrame) -> list[DataStreamWriter]:
        events = rm_events(lines, keep=["line_id"]).select("line_id", *EVENT_COLUMNS)
        return [self._append_to("events", events.dropDuplicates(["line_id", "kind"]))]


class LiveExceptions(LiveTable):
    """Record count and first and last occurrence of each exception type that starts a stack trace."""

    inputs = ("container_records",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "error_type string, records bigint, first_seen_at timestamp_ntz, last_seen_at timestamp_ntz, "
            "first_record_id bigint"
        )
        self._register = KeyedTable(spark, f"{folder}/table", ["error_type"], schema)

    def read(self) -> DataFrame:
        return self._register.read()

    def _writers(self, records: DataFrame) -> list[DataStreamWriter]:
        source_cols = ["arrived_at", "record_id"]
        first_seen = F.min(F.struct(*source_cols))
        exception_stats = (
            exceptions_in_sections(
                parse_container_sections(records, source_cols), source_cols
            )
            .dropDuplicates(["record_id", "error_type"])
            .groupBy("error_type")
            .agg(
                F.count("*").alias("records"),
                first_seen["arrived_at"].alias("first_seen_at"),
                F.max("arrived_at").alias("last_seen_at"),
                first_seen["record_id"].alias("first_record_id"),
            )
        )
        return [self._upsert_into(self._register, exception_stats)]
