"""Diagnose failures from stored container logs using late materialization: filter on metadata, then read the text.

Each section is stored with metadata: its ``copy_rank``, whether it ``succeeded``, and its potential ``role`` in a
diagnosis. The metadata alone identifies the Spark driver log of each unsuccessful attempt, and only those logs are
parsed. The logs of the failed executors they reference are parsed next, only to extract the stack trace.

Storage is partitioned by role, so the text of sections in other roles is never read. Within a role, a Bloom filter
selects the target sections at scan time, which avoids both shuffling text and broadcasting a list of keys.

Chunked logs (see ``stored_chunks``) are selected the same way, and their per-chunk signals are merged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtriage import formats
from logtriage.distributed.bloom import might_match
from logtriage.distributed.checkpoints import materialize
from logtriage.formats import STRICT, Conventions
from logtriage.functions import signals
from logtriage.functions.forms import sql_string
from logtriage.keys import ATTEMPT_KEY, ATTEMPT_SCHEMA, CONTAINER_KEY
from logtriage.operators import diagnosis
from logtriage.operators.chunked_logs import merged_summaries
from logtriage.operators.containers import copy_rank

METADATA_COLUMNS = ["copy_rank", "succeeded", "role"]
STORED_SECTION_SCHEMA = (
    f"{ATTEMPT_SCHEMA}, container_no int, host string, log_text string, "
    "copy_rank struct<minus_timed_lines: int, digest: binary>, succeeded boolean, role string, "
    "section string, place int"
)
#: The columns that uniquely identify one version of a container's log.
LOG_COPY_KEY = [*CONTAINER_KEY, "copy_rank"]
CHUNKED_ROLE = "chunked"
IS_CHUNK = f"role = '{CHUNKED_ROLE}'"

_HAS_DRIVER_ROLE = "role IN ('driver', 'both')"
_HAS_EXECUTOR_ROLE = "role IN ('executor', 'both')"


def with_section_metadata(sections: DataFrame) -> DataFrame:
    """Add the metadata columns. ``role`` is "driver", "executor", "both" or "none", or "rejected" if the text is null.

    The driver role requires that a section contains a driver log marker and does not report success. The executor role
    requires the executor error marker.
    """
    has_driver_marker = " OR ".join(
        f"contains(log_text, {sql_string(marker)})"
        for marker in formats.DRIVER_LOG_MARKERS
    )
    has_trace = f"contains(log_text, {sql_string(formats.ERROR_MARKERS['executor'])})"
    role_sql = f"""CASE WHEN log_text IS NULL THEN 'rejected'
                    WHEN NOT succeeded AND ({has_driver_marker}) THEN if({has_trace}, 'both', 'driver')
                    ELSE if({has_trace}, 'executor', 'none') END"""
    enriched = sections.withColumns(
        {"copy_rank": copy_rank(), "succeeded": signals.succeeded("log_text")}
    )
    return enriched.withColumn("role", F.expr(role_sql))


def diagnose_stored(
    sections: DataFrame,
    conventions: Conventions = STRICT,
    attempt_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the same result as ``diagnose_attempts`` for stored sections, optionally limited to ``attempt_keys``."""
    return diagnosis.classify_failures(
        gather_stored_evidence(sections, conventions, attempt_keys)
    ).select(*diagnosis.DIAGNOSIS_COLUMNS)


def gather_stored_evidence(
    sections: DataFrame,
    conventions: Conventions = STRICT,
    attempt_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the same rows as ``gather_evidence``, parsing only unsuccessful driver and failed executor logs."""
    chunks = chunk_rows(sections)

    def parse_signals(
        logs: DataFrame, target_logs: DataFrame, signal_cols: list[Column]
    ) -> DataFrame:
        parsed = diagnosis.with_error_blocks(logs).select(*LOG_COPY_KEY, *signal_cols)
        if chunks is not None:
            parsed = parsed.union(
                _extract_chunk_signals(target_logs, chunks, conventions).select(
                    parsed.columns
                )
            )
        # Identical logs with different chunk boundaries produce different but equivalent frame arrays.
        parsed = parsed.dropDuplicates(LOG_COPY_KEY)
        # Use an inner join: a semi-join would be pushed down below the parsing and shuffle the log text.
        return materialize(
            parsed.join(target_logs.select(*LOG_COPY_KEY), LOG_COPY_KEY).drop(
                "copy_rank"
            )
        )

    target_drivers = _first_container_logs(sections, ATTEMPT_KEY).filter(
        "NOT succeeded"
    )
    target_drivers = materialize(
        target_drivers
        if attempt_keys is None
        else target_drivers.join(attempt_keys, ATTEMPT_KEY, "left_semi")
    )
    drivers_without_signals = target_drivers.filter(
        f"NOT ({_HAS_DRIVER_ROLE} OR {IS_CHUNK})"
    ).selectExpr(*LOG_COPY_KEY, "'' AS log_text")
    driver_texts = _read_candidate_texts(
        target_drivers, sections.filter(_HAS_DRIVER_ROLE)
    ).union(drivers_without_signals)
    drivers = parse_signals(
        driver_texts, target_drivers, diagnosis.driver_signal_columns(conventions)
    )

    executor_keys = drivers.select(
        *ATTEMPT_KEY,
        signals.blamed_container("failed_stage.stage_message").alias("container_no"),
    )
    executor_keys = executor_keys.filter("container_no IS NOT NULL")
    candidate_logs = deduplicate_stored_logs(
        sections.filter(might_match(executor_keys))
    )
    target_executors = materialize(
        candidate_logs.filter(f"{_HAS_EXECUTOR_ROLE} OR {IS_CHUNK}").join(
            executor_keys, CONTAINER_KEY, "left_semi"
        )
    )
    executor_texts = _read_candidate_texts(
        target_executors, sections.filter(_HAS_EXECUTOR_ROLE)
    )
    executors = parse_signals(
        executor_texts, target_executors, diagnosis.executor_signal_columns(conventions)
    )
    return diagnosis.join_evidence(
        drivers.withColumnRenamed("container_no", "driver_no"), executors
    )


def chunk_rows(sections: DataFrame) -> DataFrame | None:
    """Return the chunk rows, or None if there are none. The check is cheap because chunks have their own partition."""
    chunks = sections.filter(IS_CHUNK)
    return None if chunks.isEmpty() else chunks


def deduplicate_stored_logs(sections: DataFrame) -> DataFrame:
    """Return the key and metadata of each container's most complete log, without reading the text."""
    return _first_container_logs(sections, CONTAINER_KEY)


def _first_container_logs(sections: DataFrame, group_cols: list[str]) -> DataFrame:
    """Select the most complete log copy of the lowest-numbered container in each group."""
    value_cols = [
        name for name in CONTAINER_KEY + METADATA_COLUMNS if name not in group_cols
    ]
    return (
        sections.groupBy(*group_cols)
        .agg(F.min(F.struct(*value_cols)).alias("first"))
        .select(*group_cols, "first.*")
    )


def _read_candidate_texts(target_logs: DataFrame, sections: DataFrame) -> DataFrame:
    """Read the text of the target log copies. The result may include Bloom filter false positives."""
    return sections.filter(might_match(target_logs.select(*LOG_COPY_KEY))).select(
        *LOG_COPY_KEY, "log_text"
    )


def _extract_chunk_signals(
    target_logs: DataFrame, chunks: DataFrame, conventions: Conventions
) -> DataFrame:
    """Extract signals from the chunked target logs. The Bloom filter keeps or drops all chunks of a copy together."""
    candidate_chunks = chunks.filter(
        might_match(target_logs.filter(IS_CHUNK).select(*LOG_COPY_KEY))
    )
    ranks = candidate_chunks.select("section", "copy_rank").distinct()
    return (
        merged_summaries(candidate_chunks, conventions)
        .join(ranks, "section")
        .select(*LOG_COPY_KEY, "summary.*")
    )
