"""A log archive that ingests logs once, so later queries scan only the data they need.

| Directory | Contents | Avoids |
| --- | --- | --- |
| ``rm_events`` | ResourceManager events, clustered by application | Reading other applications' files |
| ``container_logs`` | Sections and metadata, by application and role | The same, plus text not needed for diagnosis |
| ``text_index`` | N-gram index of those sections | Scanning text that cannot match a pattern |
| ``event_tally`` | Distinct events per load, bucketed by attempt | Shuffles in joins between events |

The first two tables grow with each load. The other two are refreshed on demand, processing only new loads.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtriage.analytics.search import find_first_matching_lines
from logtriage.distributed.copies import count_duplicates
from logtriage.formats import STRICT, Conventions
from logtriage.keys import ATTEMPT_KEY, FIRST_APP_ID, LAST_APP_ID
from logtriage.operators.attempts import failed_attempts
from logtriage.operators.containers import parse_sections_with_rejects
from logtriage.operators.events import EVENT_SCHEMA, rm_events
from logtriage.operators.report import explain_failures
from logtriage.operators.stored_chunks import (
    MAX_UNCHUNKED_LOG_BYTES,
    with_chunk_metadata,
)
from logtriage.operators.stored_logs import (
    STORED_SECTION_SCHEMA,
    diagnose_stored,
    with_section_metadata,
)
from logtriage.sources.buckets import BucketedTable
from logtriage.sources.clustered import ClusteredTable
from logtriage.sources.text_index import TextIndex

_SECTIONS_PER_BLOCK = 32
_RECORD_SCHEMA = f"{STORED_SECTION_SCHEMA}, rejected string"
_EVENT_COUNT_SCHEMA = f"{EVENT_SCHEMA}, copies bigint"


class LogArchive:
    """A log archive in ``base_dir``. A load may hold any subset of the logs, including late or more complete data."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = base_dir
        self._events = ClusteredTable(
            spark, f"{base_dir}/rm_events", EVENT_SCHEMA, "kind"
        )
        self._sections = ClusteredTable(
            spark, f"{base_dir}/container_logs", _RECORD_SCHEMA, "role"
        )
        self._index = TextIndex(
            spark, f"{base_dir}/text_index", "log_text", _SECTIONS_PER_BLOCK
        )
        self._tally = BucketedTable(
            spark,
            f"{base_dir}/event_tally",
            _EVENT_COUNT_SCHEMA,
            ATTEMPT_KEY,
            ["kind", *ATTEMPT_KEY],
        )

    def store_events(self, lines: DataFrame, load_no: int = 0) -> DataFrame:
        """Parse ResourceManager log lines, overwrite the load's events and return the stored rows."""
        events = rm_events(lines).to(StructType.fromDDL(EVENT_SCHEMA))
        return self._events.write(load_no, events, ["cluster_ts", "attempt"])

    def store_sections(
        self, records: DataFrame, load_no: int = 0, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite and return the load's sections. Records without a valid header are kept intact in ``rejected``."""
        sections = with_section_metadata(parse_sections_with_rejects(records, keep))
        return self._sections.write(
            load_no, sections, ["cluster_ts", "attempt", "container_no"]
        )

    def store_chunks(
        self,
        chunks: DataFrame,
        load_no: int = 0,
        max_unchunked_bytes: int = MAX_UNCHUNKED_LOG_BYTES,
    ) -> DataFrame:
        """Overwrite and return the load's sections, using the output of ``read_container_chunks``.

        Logs larger than ``max_unchunked_bytes`` remain chunked.
        """
        # Prefix section IDs with the load number, since different loads may use the same file names.
        prefixed_chunks = chunks.withColumn(
            "section", F.concat_ws(":", F.lit(load_no), "section")
        )
        sections = with_chunk_metadata(prefixed_chunks, max_unchunked_bytes)
        return self._sections.write(
            load_no,
            sections,
            ["cluster_ts", "attempt", "container_no", "section", "place"],
        )

    def events(
        self, first_app: int = FIRST_APP_ID, last_app: int = LAST_APP_ID
    ) -> DataFrame:
        return self._events.read(first_app, last_app).to(
            StructType.fromDDL(EVENT_SCHEMA)
        )

    def sections(
        self, first_app: int = FIRST_APP_ID, last_app: int = LAST_APP_ID
    ) -> DataFrame:
        """Return one row per section, or one row per chunk where ``role`` is "chunked"."""
        return self._sections.read(first_app, last_app).drop("rejected")

    def quarantine(self) -> DataFrame:
        """Return the ``value`` of records without a valid header. Chunks are keyed by ``section`` and ``place``."""
        rejected_records = self._sections.read_unclustered().filter("role = 'rejected'")
        return rejected_records.selectExpr("section", "place", "rejected AS value")

    def report(
        self,
        first_app: int = FIRST_APP_ID,
        last_app: int = LAST_APP_ID,
        conventions: Conventions = STRICT,
    ) -> DataFrame:
        """Build the report for an application range, with duplicate counts.

        Equivalent to running ``failure_report`` on the raw logs of all loads.
        """
        sections = self.sections(first_app, last_app)
        return explain_failures(
            self.events(first_app, last_app),
            lambda candidates: diagnose_stored(sections, conventions, candidates),
        )

    def update_index(self) -> None:
        """Index the container logs loaded since the last update."""
        self._index.update(self.sections())

    def search(
        self, pattern: str, first_app: int = FIRST_APP_ID, last_app: int = LAST_APP_ID
    ) -> DataFrame:
        """Run ``find_first_matching_lines`` on an application range. Unindexed loads fall back to a full scan."""
        return find_first_matching_lines(
            self.sections(first_app, last_app), pattern, index=self._index
        )

    def update_tally(self, buckets: int | None = None) -> DataFrame:
        """Refresh the event counts for loads added or changed since the last update, and return ``tally()``."""
        self._tally.update(
            self._events.versions(),
            lambda load_no: count_duplicates(self._events.read_load(load_no)),
            buckets,
        )
        return self.tally()

    def tally(self) -> DataFrame:
        """Return the event counts used by ``operators.attempts``. An event has one row per load it appears in.

        Raises ``FileNotFoundError`` if the loads have changed since ``update_tally``.
        """
        return self._tally.read(self._events.versions())

    def failed_attempts(self) -> DataFrame:
        """Refresh the event counts and return all failed attempts with duplicate counts, using bucketed joins."""
        return failed_attempts(self.update_tally(), bucketed=True)
