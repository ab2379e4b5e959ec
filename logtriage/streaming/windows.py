"""Dashboard counts of ended attempts by one-hour sliding window and final state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from logtriage.formats import END
from logtriage.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    millis_to_interval,
    from_epoch_millis,
    parse_rm_time,
    time_bucket,
)
from logtriage.jobs.incremental import DerivedTable
from logtriage.keys import ATTEMPT_KEY
from logtriage.operators.events import parse_lines_with_format
from logtriage.sources.batches import FactStore
from logtriage.sources.tables import SCHEMAS
from logtriage.streaming.live import LiveTable

_SLIDE_MS = 15 * MINUTE_MS
_WINDOW_KEY = ["window_start", "final_state"]


class LiveFailureWindows(LiveTable):
    """Distinct attempt counts over one-hour windows that slide every 15 minutes.

    An end line is counted if it arrived within ``tolerance_ms`` of its event time, and is quarantined otherwise. A
    watermark would also silently drop lines that arrive out of order or are dated before 1970. Instead, each window's
    attempts are stored, sharded by day, and each batch recomputes the counts of the windows it affects.
    """

    inputs = ("rm_log",)

    def __init__(self, spark: SparkSession, folder: str, tolerance_ms: int = HOUR_MS):
        super().__init__(spark, folder)
        self._tolerance_ms = tolerance_ms
        schema = "window_start timestamp_ntz, final_state string, attempts bigint"
        member_store = FactStore(
            spark,
            f"{folder}/facts",
            _WINDOW_KEY,
            time_bucket(F.col("window_start"), DAY_MS),
        )
        self._counts = DerivedTable(
            spark, f"{folder}/table", member_store, schema, _count_attempts
        )

    def read(self) -> DataFrame:
        return self._counts.read()

    def read_set_aside(self) -> DataFrame:
        """Return the raw end lines that were quarantined for arriving too early or too late."""
        return self.spark.read.schema(SCHEMAS["rm_log"]).parquet(
            f"{self.folder}/set_aside"
        )

    def _writers(self, lines: DataFrame) -> list[DataStreamWriter]:
        end_events = parse_lines_with_format(lines, END, keep=lines.columns).withColumn(
            "ended_at", parse_rm_time("event_time")
        )
        is_on_time = F.abs(
            F.col("arrived_at") - F.col("ended_at")
        ) <= millis_to_interval(self._tolerance_ms)
        last_slot = time_bucket(F.col("ended_at"), _SLIDE_MS)
        window_members = (
            end_events.filter(is_on_time)
            .withColumn(
                "slot",
                F.explode(F.sequence(last_slot - HOUR_MS // _SLIDE_MS + 1, last_slot)),
            )
            .select(
                from_epoch_millis(F.col("slot") * _SLIDE_MS).alias("window_start"),
                "final_state",
                *ATTEMPT_KEY,
            )
        )
        quarantined_lines = end_events.filter(~is_on_time).select(*lines.columns)
        return [
            self._for_each_batch(window_members, self._counts.absorb),
            self._append_to("set_aside", quarantined_lines),
        ]


def _count_attempts(members: DataFrame) -> DataFrame:
    return members.groupBy(*_WINDOW_KEY).agg(
        F.count_distinct(*ATTEMPT_KEY).alias("attempts")
    )
