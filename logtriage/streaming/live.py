"""Base class for live tables: query startup, catch-up runs, and the upsert and append sinks."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logtriage.sources.batches import KeyedTable


class LiveTable(ABC):
    #: Input table names, in the order that ``start`` and ``catch_up`` expect their streams.
    inputs: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, *streams: DataFrame, interval: str = "1 minute"
    ) -> list[StreamingQuery]:
        return [
            writer.trigger(processingTime=interval).start()
            for writer in self._writers(*streams)
        ]

    def catch_up(self, *streams: DataFrame) -> None:
        queries = [
            writer.trigger(availableNow=True).start()
            for writer in self._writers(*streams)
        ]
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed batch."""

    @abstractmethod
    def _writers(self, *streams: DataFrame) -> list[DataStreamWriter]:
        """Return the stream writers that maintain the table, fully configured except for the trigger."""

    def _for_each_batch(
        self, stream: DataFrame, process_batch: Callable[[int, DataFrame], None]
    ) -> DataStreamWriter:
        writer = stream.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.foreachBatch(
            lambda batch_df, batch_no: process_batch(batch_no, batch_df)
        )

    def _upsert_into(
        self, table: KeyedTable, aggregated_df: DataFrame
    ) -> DataStreamWriter:
        """Return a writer that upserts each batch's updated rows from a streaming aggregation into ``table``."""

        def upsert(batch_no: int, updates_df: DataFrame) -> None:
            if table.folders.is_finished(batch_no):
                # Spark only commits a batch's state when its rows are consumed, so force a no-op write.
                updates_df.write.format("noop").mode("append").save()
            else:
                table.replace(batch_no, updates_df)

        return self._for_each_batch(aggregated_df, upsert)

    def _append_to(self, name: str, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that appends to the Parquet table ``<folder>/<name>`` via Spark's exactly-once file sink."""
        path = f"{self.folder}/{name}"
        return stream.writeStream.format("parquet").options(
            path=path, checkpointLocation=f"{path}_checkpoint"
        )
