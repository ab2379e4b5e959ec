"""Collocation mining: find phrases whose parts occur together far more often than separately.

A phrase with count ``a`` is split at each word boundary into two parts with counts ``l`` and ``r``. The split scores
``a² / (l r)`` in parts per million, which is one million if neither part ever occurs without the other. A phrase's
score is the minimum over its splits. All arithmetic uses integers of up to 38 digits.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize_as_table
from logtriage.distributed.joins import lookup
from logtriage.distributed.ordered import number_rows
from logtriage.llm.phrase_counts import CountingLimits, PhraseCounts, count_phrases

_SCORE_SCALE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    top_k: int = 2000,
    min_count: int = 10,
    subsumption_percent: int = 50,
    limits: CountingLimits = CountingLimits(),
) -> DataFrame:
    """Return each language's ``top_k`` phrases of two or three words among those with at least ``min_count`` uses.

    Returns ``lang``, a 1-based ``rank``, ``phrase``, the counts ``a``, ``l`` and ``r`` at its lowest-scoring split, the
    language's word count ``n``, and the ``score``. Ties are broken by descending frequency, then by byte order.

    A null ``lang`` becomes "und". A null or empty text has no words, a very long one is counted in full, and duplicate
    rows are counted each time. Empty input produces no rows, and other columns are ignored regardless of their names.
    """
    return rank_collocations(
        count_phrases(docs, min_count, limits), top_k, subsumption_percent
    )


def rank_collocations(
    counts: PhraseCounts, top_k: int, subsumption_percent: int
) -> DataFrame:
    """Rank collocations from precomputed counts. Returns the same rows as ``mine_collocations``."""
    scored = materialize_as_table(score_phrases(counts.frequent, subsumption_percent))
    # Any number of phrases can tie for the last rank, so even the candidates are not ranked in a single task.
    candidates = _filter_top_k_candidates(scored, top_k).withColumn(
        "merit", F.expr("struct(-score, -a, phrase)")
    )
    ranked = number_rows(candidates, ["lang"], ["merit"], "rank").filter(
        F.col("rank") <= top_k
    )
    return lookup(ranked, counts.totals, ["lang"]).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def score_phrases(frequent: DataFrame, subsumption_percent: int) -> DataFrame:
    """Score each frequent multi-word phrase by its lowest-scoring split, using the earliest split on a tie.

    A phrase is dropped if a longer frequent phrase contains it and has at least ``subsumption_percent`` of its count.
    """
    phrases = frequent.filter("contains(phrase, ' ')").selectExpr(
        "lang", "phrase", "uses AS a"
    )
    parts = _cuts(phrases).selectExpr(
        "lang", "explode(array(head, tail)) AS phrase", "a"
    )
    longer_counts = (
        parts.filter("contains(phrase, ' ')")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    unsubsumed = phrases.join(longer_counts, ["lang", "phrase"], "left").filter(
        f"longer IS NULL OR 100 * {_cast_decimal_sql('longer')} < {subsumption_percent} * {_cast_decimal_sql('a')}"
    )
    splits = _cuts(unsubsumed)
    for part, alias in (("head", "l"), ("tail", "r")):
        splits = lookup(
            splits,
            frequent.selectExpr("lang", f"phrase AS {part}", f"uses AS {alias}"),
            ["lang", part],
        )
    score_sql = f"{_SCORE_SCALE} * {_cast_decimal_sql('a')} * a DIV ({_cast_decimal_sql('l')} * r) AS score"
    scored = splits.groupBy("lang", "phrase", "a").agg(
        F.expr(f"min(struct({score_sql}, head_words, l, r)) AS cut")
    )
    return scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _cuts(phrases: DataFrame) -> DataFrame:
    """Return one row per split point of each phrase, with the words before it as ``head`` and the rest as ``tail``."""
    with_gap_count = phrases.withColumn(
        "gaps", F.expr("length(phrase) - length(replace(phrase, ' '))")
    )
    return with_gap_count.withColumn(
        "head_words", F.expr("explode(sequence(1, gaps))")
    ).selectExpr(
        "*",
        "substring_index(phrase, ' ', head_words) AS head",
        "substring_index(phrase, ' ', head_words - gaps - 1) AS tail",
    )


def _filter_top_k_candidates(scored: DataFrame, top_k: int) -> DataFrame:
    """Keep the phrases that could rank in their language's ``top_k``, using a histogram of a few hundred score bins."""
    binned = scored.withColumn("bin", F.floor(16 * F.log2(F.col("score") + 1)))
    higher_bins_window = (
        Window.partitionBy("lang")
        .orderBy(F.desc("bin"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    histogram = (
        binned.groupBy("lang", "bin")
        .count()
        .withColumn("better", F.sum("count").over(higher_bins_window))
    )
    thresholds = (
        histogram.filter(f"nvl(better, 0) < {top_k}")
        .groupBy("lang")
        .agg(F.min("bin").alias("lowest_bin"))
    )
    return (
        lookup(binned, materialize_as_table(thresholds), ["lang"])
        .filter("bin >= lowest_bin")
        .select(*scored.columns)
    )


def _cast_decimal_sql(column: str) -> str:
    return f"CAST({column} AS decimal(19, 0))"
