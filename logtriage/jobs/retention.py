"""A container log table with a retention policy that expires old logs without changing any diagnosis."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize, materialize_as_table
from logtriage.distributed.joins import lookup
from logtriage.functions.times import DAY_MS, time_bucket
from logtriage.keys import ATTEMPT_KEY, ATTEMPT_SCHEMA, CONTAINER_KEY
from logtriage.operators import rules
from logtriage.operators.containers import (
    parse_container_sections,
    deduplicate_container_logs,
)
from logtriage.operators.diagnosis import (
    filter_by_rules,
    diagnose_from_signals,
    extract_section_signals,
)
from logtriage.sources.batches import BatchFolders

_SCHEMA = f"record_id bigint, arrived_at timestamp_ntz, {ATTEMPT_SCHEMA}, container_no int, host string, log_text string"


class StoredLogs:
    """Keyed container logs in ``<output_dir>/retained_logs``, sharded by arrival date."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._folders = BatchFolders(
            spark, f"{output_dir}/retained_logs", _arrival_day()
        )

    def apply_load(self, load_no: int, records: DataFrame) -> None:
        """Append collected records, skipping the load if it has already completed."""
        self._folders.append(
            load_no, parse_container_sections(records, keep=["record_id", "arrived_at"])
        )

    def read(self) -> DataFrame:
        return self._folders.read(_SCHEMA)

    def expire(self, cutoff: str) -> DataFrame:
        """Delete the records that ``classify_record_retention`` marks "deleted" and return the full classification.

        Only daily shards with deletions are rewritten, and they are swapped in atomically, so an interrupted or
        repeated run has no effect. Old files remain on disk until the storage owner removes the
        ``superseded_folders``.
        """
        classified_records = materialize_as_table(
            classify_record_retention(self.read(), cutoff)
        )
        expired_records = classified_records.filter("fate = 'deleted'")
        if days := {
            str(day)
            for (day,) in expired_records.select(_arrival_day()).distinct().collect()
        }:
            records = self._folders.read(
                f"{_SCHEMA}, batch_no bigint", shards=days.__contains__
            )
            self._folders.rewrite(
                days,
                records.join(
                    expired_records.select("record_id"), "record_id", "left_anti"
                ),
            )
        return classified_records.drop("arrived_at")


def classify_record_retention(sections: DataFrame, cutoff: str) -> DataFrame:
    """Return each distinct record with its size (``log_bytes``) and retention status (``fate``).

    A record is "recent" if any record of its attempt arrived at or after the cutoff. Otherwise, it is "evidence" if it
    is the first record containing a log that a diagnosis depends on: the Spark driver's or the failing executor's. All
    other records are "deleted".
    """
    record = F.struct(
        "record_id",
        "arrived_at",
        F.octet_length("log_text").cast("bigint").alias("log_bytes"),
    )
    summaries = materialize(
        extract_section_signals(sections, record.alias("record")).distinct()
    )
    records = summaries.select(*CONTAINER_KEY, "copy_rank", "summary.record.*")

    diagnosed_attempts = diagnose_from_signals(deduplicate_container_logs(summaries))
    diagnoses = materialize(
        diagnosed_attempts.select(*ATTEMPT_KEY, "driver_no", "executor_no", "rule_no")
    )
    failed_executors = filter_by_rules(diagnoses, rules.EXECUTOR_RULES).select(
        *ATTEMPT_KEY, "executor_no"
    )
    evidence_containers = diagnoses.selectExpr(
        *ATTEMPT_KEY, "driver_no AS container_no"
    ).union(failed_executors)
    evidence_records = (
        records.groupBy(*CONTAINER_KEY)
        .agg(
            F.min_by("record_id", F.struct("copy_rank", "record_id")).alias("record_id")
        )
        .join(evidence_containers, CONTAINER_KEY, "left_semi")
        .selectExpr("record_id", "'evidence' AS role")
    )
    latest_arrivals = records.groupBy(*ATTEMPT_KEY).agg(
        F.max("arrived_at").alias("latest")
    )
    # Parse in Python: with ANSI mode off, Spark would cast a malformed cutoff to null and mark no records as recent.
    is_recent = F.col("latest") >= F.lit(
        datetime.fromisoformat(cutoff).isoformat()
    ).cast("timestamp_ntz")
    retention_status = F.when(is_recent, "recent").otherwise(
        F.coalesce("role", F.lit("deleted"))
    )
    return (
        lookup(records, latest_arrivals, ATTEMPT_KEY)
        .join(evidence_records, "record_id", "left")
        .select(
            "record_id",
            *CONTAINER_KEY,
            retention_status.alias("fate"),
            "log_bytes",
            "arrived_at",
        )
    )


def _arrival_day() -> Column:
    return time_bucket(F.col("arrived_at"), DAY_MS)
