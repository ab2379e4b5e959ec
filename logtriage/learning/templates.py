"""Log template mining, used to discover line formats that no parser handles yet.

The algorithm is not specific to YARN or Spark. Lines are tokenized, and tokens containing a digit are masked as slots
up front. Other slots are detected in two ways. Free text, where many positions vary at once, is detected within
families of lines with the same length and leading words. Single slots, such as users and queues, are detected where
several templates differ in exactly one position. Merging those can enable further merges, so this repeats until
convergence. Only the first step scans the raw lines; later steps operate on distinct templates with counts.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtriage import formats
from logtriage.distributed.checkpoints import materialize_as_table
from logtriage.distributed.joins import lookup
from logtriage.functions.entries import PLACEHOLDER, mask_tokens_with_digits
from logtriage.functions.forms import strip_carriage_returns
from logtriage.operators.events import REPORT_FORMATS

_LEADING_WORDS = 2


def learn_log_templates(
    lines: DataFrame,
    records: DataFrame,
    min_cardinality: int = 4,
    keyword_threshold: float = 0.8,
) -> DataFrame:
    """Return one row per ``source`` and ``template``, covering every non-blank line of both logs exactly once.

    ``slots`` counts the template's ``<*>`` placeholders, ``variants`` the distinct masked lines merged into it, and
    ``parsed_lines`` the ``lines`` that match a pattern in ``logtriage.formats``. A position needs ``min_cardinality``
    distinct words to become a slot. A word that accounts for at least ``keyword_threshold`` of that position's lines
    stays literal, because the other values more likely come from malformed input, such as truncated lines.
    """
    container_lines = records.select(F.explode(F.split("value", "\n")).alias("value"))
    masked_lines = _count_masked_lines(lines, "rm_log", _matches_rm_parsers()).union(
        _count_masked_lines(
            container_lines, "container_records", _matches_container_parsers()
        )
    )
    candidates = _mask_free_text(masked_lines, min_cardinality)
    templates = materialize_as_table(
        _merged(candidates.withColumns({"variants": F.lit(1), "changed": F.lit(True)}))
    )
    while not templates.filter("changed").isEmpty():
        templates = materialize_as_table(
            _merged(
                _generalise_templates(templates, min_cardinality, keyword_threshold)
            )
        )
    return templates.filter("size(tokens) > 0").select(
        "source",
        F.array_join("tokens", " ").alias("template"),
        F.size(F.filter("tokens", lambda token: token == PLACEHOLDER)).alias("slots"),
        "variants",
        "lines",
        "parsed_lines",
    )


def _count_masked_lines(lines: DataFrame, source: str, is_parsed: Column) -> DataFrame:
    return (
        lines.select(strip_carriage_returns(F.col("value")).alias("line"))
        .groupBy(mask_tokens_with_digits(F.col("line")).alias("wording"))
        .agg(F.count("*").alias("lines"), F.count_if(is_parsed).alias("parsed_lines"))
        .withColumn("tokens", F.regexp_extract_all("wording", F.lit(r"\S+"), 0))
        .select(F.lit(source).alias("source"), "tokens", "lines", "parsed_lines")
    )


def _merged(templates: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("variants", "lines", "parsed_lines")]
    return templates.groupBy("source", "tokens").agg(
        *sums, F.bool_or("changed").alias("changed")
    )


def _mask_free_text(masked_lines: DataFrame, min_cardinality: int) -> DataFrame:
    """Mask all free-text positions within each family of lines at once.

    A line's ``pattern`` is null at unresolved positions, initially all but the leading words. Lines with the same
    pattern form a family. Resolving a position splits the family by the word at that position, so it is re-evaluated.
    """
    word_positions_sql = f"filter(transform(tokens, (token, i) -> if(token = '{PLACEHOLDER}', NULL, i)), i -> i IS NOT NULL)"
    prefix_length_sql = (
        f"coalesce(get({word_positions_sql}, {_LEADING_WORDS - 1}) + 1, size(tokens))"
    )
    # Keep ``leading`` outside the lambda; otherwise Spark would inline it and rescan the line for every token.
    suffix_sql = f"transform(slice(tokens, leading + 1, size(tokens)), token -> if(token = '{PLACEHOLDER}', token, NULL))"
    initial_pattern_sql = f"concat(slice(tokens, 1, leading), {suffix_sql})"
    patterns = materialize_as_table(
        masked_lines.withColumn("leading", F.expr(prefix_length_sql)).selectExpr(
            *masked_lines.columns,
            f"{initial_pattern_sql} AS pattern",
            "TRUE AS changed",
        )
    )
    while not patterns.filter("changed").isEmpty():
        patterns = materialize_as_table(
            _restore_constant_tokens(patterns, min_cardinality).select(
                *patterns.columns
            )
        )
    return patterns.withColumn(
        "tokens", F.expr(f"transform(pattern, token -> nvl(token, '{PLACEHOLDER}'))")
    )


def _restore_constant_tokens(patterns: DataFrame, min_cardinality: int) -> DataFrame:
    """Restore tokens at a family's low-cardinality positions, or at all positions if the family is not free text.

    In free text, words appear in many combinations or lines rarely repeat; neither holds for a mix of fixed formats
    of equal length. Families only ever split, so one that did not change in the previous iteration is final.
    """
    families = patterns.withColumn("family", F.xxhash64("source", F.to_json("pattern")))
    unresolved_words_sql = (
        "zip_with(tokens, pattern, (token, fixed) -> if(fixed IS NULL, token, NULL))"
    )
    position_stats = (
        families.filter("changed AND exists(pattern, token -> token IS NULL)")
        .selectExpr(
            "family", "lines", f"posexplode({unresolved_words_sql}) AS (position, word)"
        )
        .groupBy("family", "position")
        .agg(
            F.count_distinct("word").alias("values"),
            F.count("*").alias("wordings"),
            F.sum("lines").alias("lines"),
        )
        .withColumn("steady", F.col("values").between(1, min_cardinality - 1))
    )
    is_free_text_sql = f"max(wordings) >= {2 * min_cardinality} AND max(wordings) >= least(2 * max(values), max(lines) / 2)"
    # Build one flag per position so that each token's flag can be looked up by index.
    constant_flags_sql = "sort_array(collect_list(struct(position, steady))).steady"
    all_true_sql = "array_repeat(TRUE, max(position) + 1)"
    restore_flags_sql = f"CASE WHEN bool_or(steady) THEN {constant_flags_sql} WHEN NOT ({is_free_text_sql}) THEN {all_true_sql} END"
    restore_flags = position_stats.groupBy("family").agg(
        F.expr(restore_flags_sql).alias("settled")
    )
    restored_pattern_sql = (
        "transform(pattern, (token, i) -> if(settled[i], tokens[i], token))"
    )
    return lookup(families, restore_flags, ["family"], "left").withColumns(
        {
            "pattern": F.expr(restored_pattern_sql),
            "changed": F.col("settled").isNotNull(),
        }
    )


def _generalise_templates(
    templates: DataFrame, min_cardinality: int, keyword_threshold: float
) -> DataFrame:
    """Replace at most one more word in each template with a slot, but never its only remaining word."""
    # A position's context is the hash of all other tokens, computed by XORing its token hash out of the line hash.
    token_hashes_sql = (
        "transform(tokens, (token, position) -> xxhash64(position, token))"
    )
    hashed_templates = templates.withColumn(
        "line_hash",
        F.expr(
            f"aggregate({token_hashes_sql}, xxhash64(source), (so_far, one) -> so_far ^ one)"
        ),
    )
    positions = (
        hashed_templates.withColumn(
            "words", F.size(F.array_remove("tokens", PLACEHOLDER))
        )
        .selectExpr(
            "line_hash", "lines", "words", "posexplode(tokens) AS (position, token)"
        )
        .selectExpr(
            "*",
            "line_hash ^ xxhash64(position, token) AS context",
            f"token = '{PLACEHOLDER}' AS is_slot",
        )
    )
    variable_positions = (
        positions.groupBy("context", "position")
        .agg(
            F.count("*").alias("values"),
            F.bool_or("is_slot").alias("has_slot"),
            F.sum("lines").alias("context_lines"),
        )
        .filter(
            (F.col("values") >= min_cardinality)
            | (F.col("has_slot") & (F.col("values") > 1))
        )
    )
    new_slots = (
        lookup(
            positions.filter("NOT is_slot AND words > 1"),
            variable_positions,
            ["context", "position"],
        )
        .filter(F.col("lines") < keyword_threshold * F.col("context_lines"))
        .groupBy("line_hash")
        .agg(F.max_by("position", F.struct("values", "position")).alias("new_slot"))
    )
    return hashed_templates.join(new_slots, "line_hash", "left").withColumns(
        {
            "tokens": F.expr(
                f"transform(tokens, (token, i) -> if(i = new_slot, '{PLACEHOLDER}', token))"
            ),
            "changed": F.col("new_slot").isNotNull(),
        }
    )


def _matches_rm_parsers() -> Column:
    line_formats = [
        *REPORT_FORMATS.values(),
        formats.RELEASE,
        formats.NODE_LOSS,
        formats.STATE_CHANGE,
    ]
    return reduce(or_, [fmt.fits("line") for fmt in line_formats])


def _matches_container_parsers() -> Column:
    line = F.col("line")
    line_formats = [
        formats.FINAL_FAILURE,
        formats.FAILED_STAGE,
        formats.MEMORY_KILL,
        formats.LOST_TASK,
    ]
    phrases = [
        formats.SUCCESS_PHRASE,
        formats.RESULT_TOO_LARGE_PHRASE,
        *formats.ERROR_MARKERS.values(),
    ]
    predicates = [
        line.startswith(formats.SECTION_PREFIX) & formats.SECTION_HEADER.fits("line"),
        line.startswith(formats.CAUSE_PREFIX),
        line.rlike(rf"\A{formats.FRAME_NAME}"),
        *[fmt.fits("line") for fmt in (formats.STRICT.submission, *line_formats)],
        *[line.contains(phrase) for phrase in phrases],
    ]
    return reduce(or_, predicates)
