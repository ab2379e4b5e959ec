"""Search container logs for a regular expression or a catalogue of phrases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtriage.analytics.phrases import BROADCAST_BYTES, find_phrases
from logtriage.distributed.bloom import might_match
from logtriage.distributed.checkpoints import materialize
from logtriage.functions.forms import sql_string, anchor_pattern
from logtriage.keys import ATTEMPT_KEY, CONTAINER_KEY
from logtriage.operators.containers import (
    copy_rank,
    select_driver_logs,
    read_container_logs,
)
from logtriage.operators.signals import signal_columns
from logtriage.operators.stored_logs import (
    LOG_COPY_KEY,
    IS_CHUNK,
    chunk_rows,
    deduplicate_stored_logs,
)
from logtriage.sources.text_index import TextIndex

_MATCH_COLUMNS = ["line_no", "line", "lines_before"]


def find_first_matching_lines(
    sections: DataFrame,
    pattern: str,
    context_lines: int = 3,
    index: TextIndex | None = None,
) -> DataFrame:
    """Return the first fully matching ``line`` of each container log, with its ``line_no`` and ``lines_before``.

    All three are null if no line matches. Given stored sections and their ``index``, only text that survives index
    pruning is scanned; rows for the other logs are built from their outlines.
    """
    if index is None:
        return read_container_logs(
            _with_first_match(sections, pattern, context_lines), *_MATCH_COLUMNS
        )
    candidates = index.candidates(sections, pattern)
    unchunked_matches = _with_first_match(
        candidates.filter(f"NOT {IS_CHUNK}"), pattern, context_lines
    )
    matches = unchunked_matches.select(*LOG_COPY_KEY, *_MATCH_COLUMNS)
    if (chunks := chunk_rows(sections)) is not None:
        matches = matches.union(
            _first_match_in_chunks(
                chunks, candidates.filter(IS_CHUNK), pattern, context_lines
            )
        )
    return (
        deduplicate_stored_logs(sections)
        .join(matches.distinct(), LOG_COPY_KEY, "left")
        .select(*CONTAINER_KEY, *_MATCH_COLUMNS)
    )


def known_issue_matches(
    sections: DataFrame, issues: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Count the container logs, attempts and unsuccessful attempts that contain each issue's ``phrase``.

    A catalogue of up to ``broadcast_bytes`` needs only one scan of the logs (see ``phrases``).
    """
    ranked = sections.select(
        *CONTAINER_KEY,
        copy_rank().alias("copy_rank"),
        *signal_columns("succeeded"),
        "log_text",
    )
    matches = find_phrases(
        ranked, "log_text", [*LOG_COPY_KEY, "succeeded"], issues, broadcast_bytes
    )
    most_complete_copy = F.min(F.struct("copy_rank", "succeeded")).alias("fullest")
    copies = matches.marks.filter("phrase_group IS NULL")
    logs = materialize(
        copies.groupBy(*CONTAINER_KEY)
        .agg(most_complete_copy)
        .select(*CONTAINER_KEY, "fullest.*")
    )
    log_matches = matches.marks.filter("phrase_group IS NOT NULL").join(
        logs, LOG_COPY_KEY, "left_semi"
    )
    attempt_matches = log_matches.groupBy(*ATTEMPT_KEY, "phrase_group").agg(
        F.bit_or("bits").alias("bits")
    )

    log_counts = log_matches.selectExpr("phrase_group", "bits", "1 AS containers")
    attempt_counts = attempt_matches.join(
        select_driver_logs(logs, "succeeded"), ATTEMPT_KEY
    ).selectExpr(
        "phrase_group",
        "bits",
        "1 AS attempts",
        "int(NOT succeeded) AS diagnosed_attempts",
    )
    count_columns = ["containers", "attempts", "diagnosed_attempts"]
    sums = [F.sum(name).alias(name) for name in count_columns]
    # Logs from the same program contain the same phrases, so pre-aggregate identical bitmasks before exploding them.
    bitmask_counts = (
        log_counts.unionByName(attempt_counts, allowMissingColumns=True)
        .groupBy("phrase_group", "bits")
        .agg(*sums)
    )
    phrase_counts = matches.spelled_out(bitmask_counts).groupBy("phrase").agg(*sums)
    return (
        issues.join(phrase_counts, "phrase", "left")
        .select("issue_id", *count_columns)
        .fillna(0, count_columns)
    )


def _first_match_in_chunks(
    chunks: DataFrame, candidates: DataFrame, pattern: str, context_lines: int
) -> DataFrame:
    """Return the first match in each chunked log.

    Context lines may be in earlier chunks that the index pruned. A chunk's ``place`` is its last line number, so only
    chunks that end within the context range are fetched.
    """
    chunk_matches = _with_first_match(candidates, pattern, context_lines).selectExpr(
        *LOG_COPY_KEY,
        "section",
        "place - size(lines) + line_no AS match_no",
        "line",
        f"{_last_n_sql('slice(lines, 1, line_no - 1)', context_lines)} AS above",
    )
    earliest = chunk_matches.groupBy(*LOG_COPY_KEY, "section").agg(
        F.expr("min_by(struct(match_no, line, above), match_no) AS hit")
    )
    first_matches = materialize(
        earliest.filter("hit IS NOT NULL").select(*LOG_COPY_KEY, "section", "hit.*")
    )
    context_keys = first_matches.selectExpr(
        "section",
        "match_no",
        f"explode(sequence(match_no - {context_lines}, match_no)) AS place",
    )
    context_keys = context_keys.filter("place < match_no").select("section", "place")
    tail = F.expr(_last_n_sql(r"split(log_text, '\n')", context_lines)).alias("tail")
    chunk_tails = (
        chunks.filter(might_match(context_keys))
        .select("section", "place", tail)
        .join(context_keys, ["section", "place"])
    )
    earlier_lines = F.expr(
        "flatten(sort_array(collect_list(struct(place, tail))).tail) AS earlier"
    )
    context_sql = _last_n_sql("concat(nvl(earlier, array()), above)", context_lines)
    return first_matches.join(
        chunk_tails.groupBy("section").agg(earlier_lines), "section", "left"
    ).selectExpr(
        *LOG_COPY_KEY,
        "match_no AS line_no",
        "line",
        rf"array_join({context_sql}, '\n') AS lines_before",
    )


def _last_n_sql(array_sql: str, count: int) -> str:
    return f"reverse(slice(reverse({array_sql}), 1, {count}))"


def _with_first_match(
    sections: DataFrame, pattern: str, context_lines: int
) -> DataFrame:
    match_flags = (
        f"transform(lines, line -> line RLIKE {sql_string(anchor_pattern(pattern))})"
    )
    context_start = f"greatest(line_no - {context_lines}, 1)"
    return (
        sections.withColumn("lines", F.split("log_text", "\n"))
        .withColumn("line_no", F.expr(f"int(array_position({match_flags}, TRUE))"))
        .withColumn("line_no", F.nullif("line_no", F.lit(0)))
        .withColumn("line", F.expr("get(lines, line_no - 1)"))
        .withColumn(
            "lines_before",
            F.expr(
                rf"array_join(slice(lines, {context_start}, line_no - {context_start}), '\n')"
            ),
        )
    )
