"""Multi-pattern substring search whose cost scales with text size plus phrase count rather than their product.

Each text is sampled on a *grid*: one fixed-width byte n-gram per stride. Any occurrence of a long enough phrase covers
at least one sampled n-gram, and which ones depends only on its alignment. For each alignment, the phrase is indexed
under its *anchor*: the n-gram that is least frequent across all phrases.

Each sampled n-gram is looked up in a hash table of anchors. A hit gives the offsets and lengths of candidate substrings,
which are then verified by an exact lookup in the phrase table. Phrases with the same candidate span share one lookup.

A text may contain hundreds of phrases, so phrases are numbered in groups of 64 and each task emits a single bitmask per
text and group.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize
from logtriage.distributed.joins import lookup

BROADCAST_BYTES = 4 * 1024 * 1024

# (n-gram width, stride) pairs. A phrase uses the first grid guaranteed to sample one of its n-grams at any alignment.
_ANCHOR_GRIDS = ((8, 8), (5, 4), (4, 2), (1, 1))
_ONCE_PER_TEXT = (0, 2**31 - 1)
_BYTES_PER_ROW = 16
_GROUP_SIZE = 64


class PhraseMatches(NamedTuple):
    """``marks`` holds a ``bits`` mask per text and matching ``phrase_group``, plus one null-group row per text."""

    marks: DataFrame
    catalogue: DataFrame

    def spelled_out(self, bitmasks: DataFrame) -> DataFrame:
        """Explode ``bitmasks``, raw or aggregated, into one row per ``phrase``, dropping the group and bits."""
        bit = F.expr(f"explode(sequence(0, {_GROUP_SIZE - 1}))")
        set_bits = (
            bitmasks.withColumn("bit", bit).filter("getbit(bits, bit) = 1").drop("bits")
        )
        phrases = self.catalogue.selectExpr(
            "phrase_group", "bit", "string(bytes) AS phrase"
        )
        return lookup(set_bits, phrases, ["phrase_group", "bit"]).drop(
            "phrase_group", "bit"
        )


def find_phrases(
    texts: DataFrame,
    text_column: str,
    keep_columns: Sequence[str],
    phrases: DataFrame,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> PhraseMatches:
    """Find each non-empty ``phrase`` in ``texts`` and return match bitmasks grouped by ``keep_columns``.

    The text is never shuffled. Phrases are hash-partitioned into batches of about ``broadcast_bytes``, and their anchors
    (at most eight per phrase) are broadcast one batch at a time. The texts are scanned once per batch.
    """
    grid_cases = " ".join(
        f"WHEN length(bytes) >= {sum(grid) - 1} THEN {_grid_sql(*grid)}"
        for grid in _ANCHOR_GRIDS
    )
    distinct_phrases = (
        phrases.filter("phrase <> ''").selectExpr("binary(phrase) AS bytes").distinct()
    )
    catalogue = distinct_phrases.withColumn("grid", F.expr(f"CASE {grid_cases} END"))
    total_bytes, grids = catalogue.agg(
        F.sum(F.length("bytes") + _BYTES_PER_ROW), F.collect_set("grid")
    ).first()
    num_batches = (total_bytes or 0) // broadcast_bytes + 1
    catalogue = _assign_phrase_bits(catalogue, num_batches)

    empty_phrase = texts.sparkSession.sql(
        f"SELECT X'' AS bytes, {_grid_sql(*_ONCE_PER_TEXT)} AS grid"
    )
    all_grids = ", ".join(_grid_sql(*grid) for grid in sorted([_ONCE_PER_TEXT, *grids]))
    probes = (
        texts.selectExpr(*keep_columns, f"nvl(binary({text_column}), X'') AS _text")
        .selectExpr("*", f"inline(array({all_grids})) AS (_width, _stride)")
        .selectExpr(
            "*",
            "explode(sequence(1, greatest(length(_text) - _width + 1, 1), _stride)) AS _place",
        )
    )

    def search_batch(batch_no: int) -> DataFrame:
        batch = catalogue.filter(F.col("list_no") == batch_no).unionByName(
            empty_phrase, allowMissingColumns=True
        )
        phrase_bits = batch.selectExpr(
            "bytes AS _bytes", "phrase_group", "shiftleft(1L, bit) AS bits"
        )
        candidates = probes.join(
            F.broadcast(_build_anchors(batch)),
            F.expr("xxhash64(substr(_text, _place, _width)) = _hash"),
        )
        matches = candidates.join(
            F.broadcast(phrase_bits),
            F.expr("substr(_text, _place - _shift, _length) = _bytes"),
        )
        return materialize(
            matches.groupBy(*keep_columns, "phrase_group").agg(
                F.bit_or("bits").alias("bits")
            )
        )

    return PhraseMatches(
        reduce(DataFrame.union, map(search_batch, range(num_batches))), catalogue
    )


def _assign_phrase_bits(catalogue: DataFrame, num_batches: int) -> DataFrame:
    """Assign each phrase a batch (``list_no``), ``phrase_group`` and ``bit``. Sorting groups common prefixes together."""
    batched = catalogue.withColumn("list_no", F.pmod(F.hash("bytes"), num_batches))
    numbered = batched.withColumn(
        "number", F.expr("row_number() OVER (PARTITION BY list_no ORDER BY bytes) - 1")
    )
    group_sql = f"number DIV {_GROUP_SIZE} * {num_batches} + list_no AS phrase_group"
    return numbered.selectExpr(
        *batched.columns, group_sql, f"number % {_GROUP_SIZE} AS bit"
    )


def _build_anchors(catalogue: DataFrame) -> DataFrame:
    """Return each anchor's ``_hash``, its offset in the phrase (``_shift``) and the phrase's ``_length``.

    Spark joins on numeric keys several times faster than on binary keys. The exact phrase lookup that follows filters
    out hash collisions.
    """
    ngrams = catalogue.selectExpr(
        "*", "explode(sequence(0, length(bytes) - grid.width)) AS shift"
    ).selectExpr(
        "bytes",
        "shift",
        "shift % grid.stride AS alignment",
        "substr(bytes, shift + 1, grid.width) AS gram",
    )
    rarest_ngram = F.expr("min(struct(count, gram, shift)) AS anchor")
    anchors = (
        ngrams.join(ngrams.groupBy("gram").count(), "gram")
        .groupBy("bytes", "alignment")
        .agg(rarest_ngram)
    )
    spans = anchors.selectExpr(
        "xxhash64(anchor.gram) AS _hash",
        "anchor.shift AS _shift",
        "length(bytes) AS _length",
    )
    return spans.distinct()


def _grid_sql(width: int, stride: int) -> str:
    return f"struct({width} AS width, {stride} AS stride)"
