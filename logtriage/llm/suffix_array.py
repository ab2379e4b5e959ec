"""A suffix array by distributed prefix doubling (Manber and Myers, 1993), and its longest-common-prefix intervals.

The input is a set of sequences, as rows of ``position``, ``symbol`` and ``remaining``, the length of the suffix from
there. The positions of one sequence are consecutive, and at least one unused position follows each sequence.

Only built-in functions are used. A window never spans more than one sequence. Equal prefixes, which can be any share of
the rows, are reduced by partial aggregation and joined back in a way that adaptive execution can split.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize_as_table
from logtriage.distributed.joins import lookup

# Doubling twice before ranking again moves the least data (Dementiev et al., 2008).
_DOUBLINGS_PER_PASS = 2
_BLOCKS = [f"block_{number}" for number in range(2**_DOUBLINGS_PER_PASS)]
_PAST_THE_END = -1


class SuffixArray(NamedTuple):
    """``ranks`` holds each ``position`` with a ``rank`` that sorts as its suffix does; equal suffixes have equal ranks.

    A rank is an array, with one number for each pass that the suffix entered tied. ``levels`` maps each block length of
    the doubling to the ranks of the suffixes' first blocks of that length; ``tied`` says that the first occurs again.
    """

    ranks: DataFrame
    levels: dict[int, DataFrame]


def build_suffix_array(sequences: DataFrame) -> SuffixArray:
    """Rank ever longer prefixes by the ranks of their parts, until no two suffixes that go on are tied.

    A sequence without a tied suffix takes part in no further pass, so a few long repeats do not make the whole input
    be sorted again and again. The symbols must be non-negative integers.
    """
    ranks = sequences.selectExpr(
        "position", "remaining", "symbol AS rank", "TRUE AS tied"
    )
    levels, passes, length = {}, [], 1
    while True:
        blocks = levels[length] = materialize_as_table(
            _lookahead_block_ranks(ranks, length)
        )
        length *= len(_BLOCKS)
        # The ids rise through the sorted partitions, and writing them down fixes them against a retried task.
        prefixes = materialize_as_table(
            blocks.groupBy(*_BLOCKS)
            .agg((F.count_if(F.col("remaining") >= length) > 1).alias("still_tied"))
            .orderBy(*_BLOCKS)
            .withColumn("rank", F.monotonically_increasing_id())
        )
        ranked = blocks.join(prefixes, _BLOCKS)
        passes.append(
            ranked.filter("tied").select(
                "position", F.lit(len(passes)).alias("pass_no"), "rank"
            )
        )
        if prefixes.filter("still_tied").isEmpty():
            by_pass = F.expr(
                "sort_array(collect_list(struct(pass_no, rank))).rank AS rank"
            )
            return SuffixArray(
                reduce(DataFrame.union, passes).groupBy("position").agg(by_pass), levels
            )
        ranks = ranked.selectExpr("position", "remaining", "rank", "still_tied AS tied")


def longest_earlier_matches(array: SuffixArray) -> DataFrame:
    """Each ``position`` that starts like an earlier one, the longest such ``length``, and the earliest such ``origin``.

    The suffixes that share their first ``length`` symbols are an interval of the suffix array, named here by its
    earliest member and that length. Every suffix looks for its deepest interval that it is not the earliest of, by
    narrowing its interval with blocks of each length in turn, the longest first.
    """
    matches = array.ranks.limit(0).selectExpr(
        "position", "0L AS length", "position AS origin"
    )
    for block_length in sorted(array.levels, reverse=True):
        deeper = _extend_matches(matches, array.levels[block_length], block_length)
        longest = [
            F.max("length").alias("length"),
            F.max_by("origin", "length").alias("origin"),
        ]
        matches = materialize_as_table(
            matches.union(deeper).groupBy("position").agg(*longest)
        )
    return matches


def _lookahead_block_ranks(ranks: DataFrame, length: int) -> DataFrame:
    """The ranks of each suffix's first blocks of ``length``, in the sequences that still have a tied suffix."""
    along = Window.partitionBy("sequence").orderBy("position")
    whole = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ahead = {
        name: F.lead("rank", no * length, _PAST_THE_END).over(along)
        for no, name in enumerate(_BLOCKS)
    }
    return (
        ranks.withColumn("sequence", F.col("position") + F.col("remaining"))
        .withColumns({**ahead, "goes_on": F.max("tied").over(whole)})
        .filter("goes_on")
        .select("position", "remaining", "tied", *_BLOCKS)
    )


def _extend_matches(
    matches: DataFrame, blocks: DataFrame, block_length: int
) -> DataFrame:
    """The matches that are some whole blocks longer than a known one, or than the empty one.

    An interval's members that have gone deeper before need not take part: each has an earlier one that does.
    """
    blocks = blocks.filter("tied").withColumnRenamed("position", "next")
    origins = matches.selectExpr("origin AS position", "length", "origin").distinct()
    in_intervals = (
        matches.union(origins)
        .withColumn("next", F.col("position") + F.col("length"))
        .join(blocks, "next")
    )
    in_root = blocks.withColumns(
        {"position": F.col("next"), "length": F.lit(0), "origin": F.lit(_PAST_THE_END)}
    )

    def first_blocks(number: int, name: str) -> Column:
        return (
            F.when(F.col("count") > number, F.col(name))
            .otherwise(_PAST_THE_END)
            .alias(name)
        )

    members = (
        in_intervals.unionByName(in_root)
        .withColumn("count", F.explode(F.lit(list(range(1, len(_BLOCKS))))))
        .filter(F.col("count") * block_length <= F.col("remaining"))
        .select(
            "position",
            "origin",
            (F.col("length") + F.col("count") * block_length).alias("length"),
            *[first_blocks(number, name) for number, name in enumerate(_BLOCKS[:-1])],
        )
    )
    interval = [*_BLOCKS[:-1], "origin", "length"]
    shared = members.groupBy(*interval).agg(
        F.min("position").alias("earliest"), F.count("*").alias("size")
    )
    later = lookup(members, shared.filter("size > 1"), interval).filter(
        "earliest < position"
    )
    return later.selectExpr("position", "length", "earliest AS origin")
