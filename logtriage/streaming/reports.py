"""Live tables for failed attempts, diagnoses and the combined report.

A late-arriving row can update or retract a stored row, which Spark's streaming joins cannot express. The stream
therefore only parses, and each batch is applied as an incremental load (see ``logtriage.jobs.incremental``). Late data
is never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from logtriage.jobs.incremental import (
    AttemptFacts,
    DerivedTable,
    StoredDiagnoses,
    build_diagnoses_from_facts,
    build_facts,
)
from logtriage.operators.attempts import SUMMARY_SCHEMA, failed_attempt_summaries
from logtriage.operators.diagnosis import VERDICT_SCHEMA
from logtriage.operators.events import rm_events
from logtriage.operators.report import with_diagnoses
from logtriage.streaming.live import LiveTable


class LiveFailedAttempts(LiveTable):
    """One summary per failed attempt, emitted once all five of its events have arrived."""

    inputs = ("rm_log",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        facts = AttemptFacts(spark, f"{folder}/facts")
        self._table = DerivedTable(
            spark, f"{folder}/table", facts, SUMMARY_SCHEMA, failed_attempt_summaries
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _writers(self, lines: DataFrame) -> list[DataStreamWriter]:
        return [self._for_each_batch(rm_events(lines), self._table.absorb)]


class LiveDiagnoses(LiveTable):
    """One diagnosis per unsuccessful attempt.

    A diagnosis is updated when the driver's log, an implicated executor's log or a more complete log arrives late.
    """

    inputs = ("container_records",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = StoredDiagnoses(spark, folder)

    def read(self) -> DataFrame:
        return self._table.read()

    def _writers(self, records: DataFrame) -> list[DataStreamWriter]:
        return [self._for_each_batch(records, self._table.apply_load)]


class LiveReport(LiveTable):
    """One row per attempt that both logs show as failed. Either stream may lag the other by any amount of time."""

    inputs = ("rm_log", "container_records")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        facts = AttemptFacts(spark, f"{folder}/facts")
        schema = f"{SUMMARY_SCHEMA}, {VERDICT_SCHEMA}"
        self._table = DerivedTable(
            spark, f"{folder}/table", facts, schema, _build_report_from_facts
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _writers(self, lines: DataFrame, records: DataFrame) -> list[DataStreamWriter]:
        return [
            self._for_each_batch(
                build_facts(rm_events(lines), records), self._table.absorb
            )
        ]


def _build_report_from_facts(facts: DataFrame) -> DataFrame:
    return with_diagnoses(
        failed_attempt_summaries(facts.filter("kind IS NOT NULL")),
        build_diagnoses_from_facts(facts),
    )
