"""Tables that are updated incrementally as logs arrive in numbered loads.

Each load's raw text is parsed once and persisted as compact facts. Results are then recomputed for the affected keys
only, from their full fact history, so late-arriving rows can insert, update or delete earlier results. Loads are
idempotent: completed loads are skipped and partial loads are completed, so replaying them recovers from any failure.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtriage.distributed.branches import run_in_parallel
from logtriage.distributed.checkpoints import materialize
from logtriage.distributed.copies import count_duplicates
from logtriage.keys import APPLICATION_KEY, ATTEMPT_KEY
from logtriage.operators.attempts import failed_attempts
from logtriage.operators.containers import parse_container_sections
from logtriage.operators.diagnosis import (
    DIAGNOSIS_SCHEMA,
    VERDICT_COLUMNS,
    diagnose_section_clues,
    extract_section_signals,
)
from logtriage.operators.events import EVENT_COLUMNS, rm_events
from logtriage.operators.report import REPORT_SCHEMA, report_table, with_diagnoses
from logtriage.sources.batches import FactStore, KeyedTable, AffectedFacts

_APPLICATIONS_PER_SHARD = 4096
_ATTEMPTS_PER_SHARD = 1024
_ACTIVATIONS = "activations"


def application_shard() -> Column:
    """Shard by application ID range. IDs are assigned in submission order, so each load spans only a few shards."""
    return F.expr(f"concat(cluster_ts, '-', app_id DIV {_APPLICATIONS_PER_SHARD})")


def attempt_shard() -> Column:
    """Shard by application ID range and attempt range.

    This separates a long-running application's recent attempts from its older attempts and its activation events.
    """
    attempt_range = F.expr(
        f"nvl(string(attempt DIV {_ATTEMPTS_PER_SHARD}), '{_ACTIVATIONS}')"
    )
    return F.concat_ws("_", application_shard(), attempt_range)


def filter_by_arrival_time(
    df: DataFrame, start: str | None, end: str | None
) -> DataFrame:
    """Keep rows with ``arrived_at`` in ``[start, end)``. None leaves that side unbounded."""
    if start is not None:
        df = df.filter(F.col("arrived_at") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        df = df.filter(F.col("arrived_at") < F.lit(end).cast("timestamp_ntz"))
    return df


class AttemptFacts(FactStore):
    """A store of attempt facts and the activation events that map applications to users.

    A batch affects the attempts it has facts for. It affects all attempts of an application only if it introduces a
    new user for that application, so a service with many attempts is not fully recomputed on every batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ATTEMPT_KEY, attempt_shard())

    def _touched(self, schema: StructType, batch_no: int) -> AffectedFacts:
        def get_app_range(shard: str) -> str:
            return shard.partition("_")[0]

        def should_read(shard: str) -> bool:
            return not shard.endswith(_ACTIVATIONS) and (
                shard in shards or get_app_range(shard) in changed_app_ranges
            )

        batch = self.folders.read_batch(schema, batch_no)
        shards = self.folders.shards_of(batch_no)
        activation_shards = {
            f"{get_app_range(shard)}_{_ACTIVATIONS}" for shard in shards
        }
        activations = self.folders.read(schema, batch_no, activation_shards)
        first_seen = activations.groupBy(*APPLICATION_KEY, "user_name").agg(
            F.min("batch_no").alias("batch_no")
        )
        apps_with_new_user = materialize(
            first_seen.filter(F.col("batch_no") == batch_no).select(*APPLICATION_KEY)
        )
        changed_app_ranges = {
            app_range
            for (app_range,) in apps_with_new_user.select(application_shard())
            .distinct()
            .collect()
        }

        stored_facts = self.folders.read(
            schema,
            batch_no,
            should_read if changed_app_ranges else shards - activation_shards,
        )
        stale_keys = stored_facts.select(*ATTEMPT_KEY).join(
            apps_with_new_user, APPLICATION_KEY, "left_semi"
        )
        keys = materialize(
            batch.select(*ATTEMPT_KEY)
            .filter("attempt IS NOT NULL")
            .union(stale_keys)
            .distinct()
        )
        return AffectedFacts(
            keys,
            stored_facts.join(keys, ATTEMPT_KEY, "left_semi").unionByName(activations),
        )


class DerivedTable:
    """A materialized view at ``path`` that always equals ``transform`` applied to all ``facts`` loaded so far.

    ``transform`` must process each key independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        facts: FactStore,
        schema: str,
        transform: Callable[[DataFrame], DataFrame],
    ):
        self._facts = facts
        self._table = KeyedTable(spark, path, facts.key, schema, facts.shard)
        self._derive = transform

    def finished_loads(self) -> list[int]:
        return self._table.folders.finished()

    def absorb(self, load_no: int, facts: DataFrame) -> None:
        """Append a load's facts and recompute the affected keys. Load numbers must be increasing."""
        if not self._table.folders.is_finished(load_no):
            affected = self._facts.add(load_no, facts)
            self._table.replace(load_no, self._derive(affected.facts), affected.keys)

    def read(self, as_of_load: int | None = None) -> DataFrame:
        return self._table.read(as_of_load)


class StoredReport(DerivedTable):
    """The failure report table, updated incrementally by attempt key."""

    def __init__(self, spark: SparkSession, base_dir: str):
        facts = AttemptFacts(spark, f"{base_dir}/facts")
        super().__init__(
            spark, f"{base_dir}/table", facts, REPORT_SCHEMA, _build_report_from_facts
        )

    def apply_load(self, load_no: int, lines: DataFrame, records: DataFrame) -> None:
        events = count_duplicates(rm_events(lines).select(*EVENT_COLUMNS))
        self.absorb(load_no, build_facts(events, records))


class StoredDiagnoses(DerivedTable):
    """The diagnosis table, updated incrementally by attempt key. Logs are deduplicated across loads and sources."""

    def __init__(self, spark: SparkSession, base_dir: str):
        facts = FactStore(spark, f"{base_dir}/facts", ATTEMPT_KEY, attempt_shard())
        super().__init__(
            spark, f"{base_dir}/table", facts, DIAGNOSIS_SCHEMA, diagnose_section_clues
        )

    def apply_load(self, load_no: int, records: DataFrame) -> None:
        self.absorb(load_no, extract_section_signals(parse_container_sections(records)))

    def changes(self, load_no: int) -> DataFrame:
        """Return every attempt present before or after a load, with its ``merge_action`` and latest diagnosis."""
        diagnosis = F.struct(*VERDICT_COLUMNS)
        before = self.read(load_no - 1).select(*ATTEMPT_KEY, diagnosis.alias("before"))
        after = self.read(load_no).select(*ATTEMPT_KEY, diagnosis.alias("after"))
        action = F.expr(
            """CASE WHEN before IS NULL THEN 'inserted' WHEN after IS NULL THEN 'deleted'
                    WHEN before = after THEN 'unchanged' ELSE 'updated' END"""
        )
        merged = before.join(after, ATTEMPT_KEY, "full").withColumn(
            "verdict", F.coalesce("after", "before")
        )
        return merged.select(*ATTEMPT_KEY, action.alias("merge_action"), "verdict.*")


def build_facts(events: DataFrame, records: DataFrame) -> DataFrame:
    """Union ResourceManager events and container log signals into one table. ``kind`` is null for signal rows."""
    return events.unionByName(
        extract_section_signals(parse_container_sections(records)),
        allowMissingColumns=True,
    )


def build_diagnoses_from_facts(facts: DataFrame) -> DataFrame:
    """Compute diagnoses from the output of ``build_facts``."""
    return diagnose_section_clues(facts.filter("kind IS NULL"))


def _build_report_from_facts(facts: DataFrame) -> DataFrame:
    event_counts = facts.filter("kind IS NOT NULL").select(*EVENT_COLUMNS, "copies")
    attempts, diagnoses = run_in_parallel(
        facts.sparkSession,
        lambda: failed_attempts(materialize(event_counts)),
        lambda: build_diagnoses_from_facts(facts),
    )
    return report_table(with_diagnoses(attempts, diagnoses))
