"""Diagnose failures from chunked logs (see ``sources.chunks``), so that a log does not have to fit in one row.

Each chunk is summarized independently, and merging a section's summaries gives exactly the same signals as processing
its full text. A phrase signal is true if any chunk contains the phrase, and a first-match signal comes from the
earliest chunk with a match.

A stack trace can span any number of chunks, so each chunk summarizes two *fragments* per error marker: the opening
(a trace starting in this chunk) and the continuation (leading lines that would continue an earlier trace). The full
trace is the first opening plus subsequent continuations, up to the first fragment that ends within its chunk.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtriage import formats
from logtriage.distributed.bloom import might_match
from logtriage.distributed.checkpoints import materialize
from logtriage.formats import ERROR_MARKERS, STRICT, Conventions
from logtriage.functions import signals, traces
from logtriage.functions.sections import timed_lines
from logtriage.keys import CONTAINER_KEY
from logtriage.operators.diagnosis import TRACES_WITH_FRAMES, diagnose_section_clues
from logtriage.operators.signals import signal_columns
from logtriage.sources.chunks import compute_section_digests

_PHRASE_SIGNALS = ["succeeded", "getter_error", "result_too_large"]
_FIRST_MATCH_SIGNALS = ["am_exception", "app_name", "failed_stage"]


def diagnose_chunks(chunks: DataFrame, conventions: Conventions = STRICT) -> DataFrame:
    """Diagnose chunked logs. The result matches ``diagnose_attempts`` for any split on line boundaries."""
    return diagnose_section_clues(merge_chunk_signals(chunks, conventions))


def merge_chunk_signals(
    chunks: DataFrame, conventions: Conventions = STRICT
) -> DataFrame:
    """Compute ``extract_section_signals`` rows from chunks.

    The ``copy_rank`` digest is only populated where it breaks a tie between sections with different signals.
    """
    sections = materialize(merged_summaries(chunks, conventions))
    tie_key = [*CONTAINER_KEY, "timed_lines"]
    ties = (
        sections.groupBy(*tie_key)
        .agg(F.count_distinct("summary").alias("versions"))
        .filter("versions > 1")
    )
    tied_sections = materialize(
        sections.join(ties, tie_key, "left_semi").select("section")
    )
    digests = compute_section_digests(chunks.filter(might_match(tied_sections))).join(
        tied_sections, "section"
    )
    rank = F.expr("struct(-timed_lines AS minus_timed_lines, digest) AS copy_rank")
    return sections.join(digests, "section", "left").select(
        *CONTAINER_KEY, rank, "summary"
    )


def merged_summaries(chunks: DataFrame, conventions: Conventions = STRICT) -> DataFrame:
    """Return one row per ``section``, with its ``timed_lines`` count and its signals in a ``summary`` struct."""
    return _merge(_summarize_chunks(chunks, conventions))


def _summarize_chunks(chunks: DataFrame, conventions: Conventions) -> DataFrame:
    """Reduce each chunk to one narrow summary row. This is the only step that reads the log text."""
    fragment_inputs, fragment_columns = {}, []
    for name, marker in ERROR_MARKERS.items():
        for kind, remainder in (
            ("opening", traces.substring_after_marker("log_text", marker)),
            ("continuation", F.col("log_text")),
        ):
            fragment_inputs[f"{name}_{kind}"] = remainder, marker
            fragment_columns.append(
                _summarize_trace_fragment(
                    f"{name}_{kind}",
                    conventions if name in TRACES_WITH_FRAMES else None,
                )
            )
    with_fragments = chunks.withColumns(
        {
            f"{fragment}_rest": remainder
            for fragment, (remainder, _) in fragment_inputs.items()
        }
    ).withColumns(
        {
            f"{fragment}_text": traces.truncate_at_block_end(f"{fragment}_rest", marker)
            for fragment, (_, marker) in fragment_inputs.items()
        }
    )
    return with_fragments.select(
        *CONTAINER_KEY,
        "section",
        "place",
        timed_lines("log_text").alias("timed_lines"),
        *signal_columns(*_PHRASE_SIGNALS, "app_name", conventions=conventions),
        formats.FINAL_FAILURE.first_in("log_text")["exception"].alias("am_exception"),
        signals.failed_stage("log_text").alias("failed_stage"),
        F.expr(traces.origin_sql(r"substring_index(log_text, '\n', -1)")).alias(
            "last_origin"
        ),
        *fragment_columns,
    )


def _summarize_trace_fragment(fragment: str, conventions: Conventions | None) -> Column:
    """Summarize a fragment's contribution to its stack trace. The trace *body* is everything after the marker line."""
    text_col = f"{fragment}_text"
    body = (
        F.get(F.split(text_col, "\n", 2), 1)
        if fragment.endswith("opening")
        else F.col(text_col)
    )
    fields = [
        (F.octet_length(text_col) < F.octet_length(f"{fragment}_rest")).alias("ends"),
        (F.rtrim(body, F.lit("\n")) != "").alias("has_body"),
        F.substring_index(F.substring_index(body, "\n", 1), ":", 1).alias("error_type"),
    ]
    if conventions:
        first_line_sql = (
            rf"substring_index({text_col}, '\n', 1)"
            if fragment.endswith("continuation")
            else "''"
        )
        fields.append(
            F.array_distinct(
                traces.extract_program_frames(text_col, conventions)
            ).alias("frames")
        )
        fields.append(
            traces.extract_program_frames(first_line_sql, conventions).alias(
                "top_frames"
            )
        )
    return F.when(F.isnotnull(text_col), F.struct(*fields)).alias(fragment)


def _merge(summaries: DataFrame) -> DataFrame:
    section_window = Window.partitionBy("section").orderBy("place")
    preceding_window = section_window.rowsBetween(Window.unboundedPreceding, -1)

    def select_fragment(name: str) -> Column:
        trace_started = F.count(f"{name}_opening").over(preceding_window) > 0
        return F.when(trace_started, F.col(f"{name}_continuation")).otherwise(
            F.col(f"{name}_opening")
        )

    def null_if_trace_ended(name: str) -> Column:
        return F.when(
            ~F.bool_or(f"{name}.ends").over(preceding_window).eqNullSafe(True),
            F.col(name),
        )

    def first_non_null(column: str) -> Column:
        return F.expr(f"min_by({column}, place) FILTER (WHERE {column} IS NOT NULL)")

    def get_error_type(name: str) -> Column:
        return F.when(
            F.bool_or(f"{name}.has_body"), first_non_null(f"{name}.error_type")
        ).alias(f"{name}_type")

    fragments = summaries.withColumns(
        {name: select_fragment(name) for name in ERROR_MARKERS}
    )
    fragments = fragments.withColumns(
        {name: null_if_trace_ended(name) for name in ERROR_MARKERS}
    )
    merged = (
        fragments.withColumn("origin_above", F.lag("last_origin").over(section_window))
        .groupBy(*CONTAINER_KEY, "section")
        .agg(
            F.sum("timed_lines").alias("timed_lines"),
            *[F.bool_or(name).alias(name) for name in _PHRASE_SIGNALS],
            *[first_non_null(name).alias(name) for name in _FIRST_MATCH_SIGNALS],
            *map(get_error_type, ERROR_MARKERS),
            *map(_merge_frames, TRACES_WITH_FRAMES),
        )
    )
    key_columns = [*CONTAINER_KEY, "section", "timed_lines"]
    summary = F.struct(*[name for name in merged.columns if name not in key_columns])
    return merged.fillna({"am_exception": formats.UNNAMED_EXCEPTION}).select(
        *key_columns, summary.alias("summary")
    )


def _merge_frames(name: str) -> Column:
    """Merge a trace's stack frames across chunks: closures before main methods, otherwise in stack trace order.

    A frame on a chunk's first line is the caller of the previous chunk's last line. A copy with that origin is prepended
    to the fragment's frames, so the uncorrected frame is never the first for its program.
    """
    fix_origin_sql = "frame -> struct(frame.program, frame.frame_kind, frame.code_line, origin_above AS origin)"
    frames_sql = f"concat(transform({name}.top_frames, {fix_origin_sql}), {name}.frames) AS frames"
    fragments_sql = f"collect_list(struct(place, {frames_sql})) FILTER (WHERE size({name}.frames) > 0)"
    sorted_frames_sql = f"flatten(sort_array({fragments_sql}).frames)"
    frames_by_kind = [
        f"filter({sorted_frames_sql}, frame -> frame.frame_kind = '{kind}')"
        for kind in ("closure", "main")
    ]
    return F.expr(
        f"array_distinct(concat({', '.join(frames_by_kind)})) AS {name}_frames"
    )
