"""Store arbitrarily large logs as size-bounded rows, alongside logs that fit in a single row.

Small sections that were read in chunks (see ``sources.chunks``) are reassembled. Larger ones stay split and get the
role "chunked". Each chunk carries the metadata of its whole section, so a chunked log is deduplicated against the
container's other copies like any other row. It is parsed only if it belongs to an unsuccessful Spark driver or to the
failed executor that a driver references.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize_as_table
from logtriage.distributed.joins import lookup
from logtriage.functions import signals
from logtriage.functions.sections import timed_lines
from logtriage.keys import CONTAINER_KEY
from logtriage.operators.stored_logs import (
    CHUNKED_ROLE,
    METADATA_COLUMNS,
    with_section_metadata,
)
from logtriage.sources.chunks import compute_section_digests

MAX_UNCHUNKED_LOG_BYTES = 4 * 1024 * 1024


def with_chunk_metadata(
    chunks: DataFrame, max_unchunked_bytes: int = MAX_UNCHUNKED_LOG_BYTES
) -> DataFrame:
    """Return ``with_section_metadata`` rows for sections up to ``max_unchunked_bytes``, and chunk rows for the rest.

    Only chunk rows have ``section`` and ``place``, the chunk's last line number. Concatenating their ``log_text`` with
    newlines in ``place`` order reproduces the section exactly. Sections without a key are split the same way, but get
    the role "rejected" and store their text in the ``rejected`` column. Sections containing only newlines are dropped.
    """
    section_sizes = chunks.groupBy("section").agg(
        (F.sum(F.octet_length("log_text") + 1) - 1).alias("log_bytes")
    )
    large_sections = materialize_as_table(
        section_sizes.filter(F.col("log_bytes") > max_unchunked_bytes).select("section")
    )
    reassembled = with_section_metadata(
        _reassemble_sections(lookup(chunks, large_sections, ["section"], "left_anti"))
    )
    chunked = _compute_chunk_metadata(
        lookup(chunks, large_sections, ["section"], "left_semi")
    )
    return _mark_rejects(reassembled.unionByName(chunked, allowMissingColumns=True))


def _mark_rejects(df: DataFrame) -> DataFrame:
    has_key = F.col("app_id").isNotNull()
    columns = {
        name: F.when(has_key, F.col(name)) for name in ["log_text", *METADATA_COLUMNS]
    }
    columns |= {
        "role": columns["role"].otherwise("rejected"),
        "rejected": F.when(~has_key, F.col("log_text")),
    }
    return df.withColumns(columns)


def _reassemble_sections(chunks: DataFrame) -> DataFrame:
    text = F.expr(
        r"array_join(sort_array(collect_list(struct(place, log_text))).log_text, '\n')"
    )
    sections = chunks.groupBy(*CONTAINER_KEY, "host", "section").agg(
        F.rtrim(text, F.lit("\n")).alias("log_text")
    )
    return sections.filter("log_text <> ''").drop("section")


def _compute_chunk_metadata(chunks: DataFrame) -> DataFrame:
    """Compute section metadata from per-chunk statistics. Only the digest requires the section's text in order."""
    trimmed_text = F.rtrim("log_text", F.lit("\n"))
    chunk_stats = chunks.select(
        "section",
        "place",
        F.size(F.split("log_text", "\n")).alias("lines"),
        timed_lines("log_text").alias("timed_lines"),
        signals.succeeded("log_text").alias("succeeded"),
        F.when(trimmed_text != "", F.col("place")).alias("filled_place"),
    )
    section_window = Window.partitionBy("section")
    windowed_stats = chunk_stats.select(
        "section",
        "place",
        F.sum("lines")
        .over(section_window.orderBy("place"))
        .cast("int")
        .alias("last_line"),
        F.max("filled_place").over(section_window).alias("last_place"),
        (-F.sum("timed_lines").over(section_window))
        .cast("int")
        .alias("minus_timed_lines"),
        F.bool_or("succeeded").over(section_window).alias("succeeded"),
    )
    metadata = materialize_as_table(
        windowed_stats.filter("place <= last_place").join(
            compute_section_digests(chunks), "section"
        )
    )
    text = F.when(F.col("place") == F.col("last_place"), trimmed_text).otherwise(
        F.col("log_text")
    )
    trimmed_line_count = F.octet_length("log_text") - F.octet_length(text)
    return chunks.join(metadata, ["section", "place"]).select(
        *CONTAINER_KEY,
        "host",
        text.alias("log_text"),
        F.struct("minus_timed_lines", "digest").alias("copy_rank"),
        "succeeded",
        F.lit(CHUNKED_ROLE).alias("role"),
        "section",
        (F.col("last_line") - trimmed_line_count).alias("place"),
    )
