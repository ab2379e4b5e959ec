"""Jaccard similarity joins between sets, represented as distinct (``set_id``, ``item``) rows.

Each set is sorted by ascending item frequency and expanded into *suffixes* (``tail`` in column names), one starting at
each item. The intersection of two sets equals that of their suffixes from the first shared item, so only suffixes
with the same first item need to be compared. This reduces the work in three ways:

* Few suffixes start with any given rare item.
* A suffix starting with a frequent item contains only items at least as frequent. There are few distinct suffixes of
  this kind, and identical suffixes from sets of the same size are deduplicated before comparison.
* Suffixes too short to reach the threshold are pruned (the prefix filter of Bayardo et al., 2007).

Suffixes are identified by hash, and their items are attached only when needed for a comparison. Each set must fit in
a row. When many suffixes share a first item, they are compared in tiles of bounded size to spread the work across the
cluster.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize
from logtriage.distributed.joins import lookup

SUFFIXES_PER_TILE = 2000


def find_similar_pairs(
    set_items: DataFrame, threshold: float, tails_per_tile: int = SUFFIXES_PER_TILE
) -> DataFrame:
    """Return all pairs of sets ``a`` < ``b`` whose ``similarity`` is at least ``threshold``."""
    sets = _build_ordered_sets(set_items)
    suffixes = _generate_suffixes(sets, threshold)
    return (
        _find_matching_suffixes(sets, suffixes, threshold, tails_per_tile)
        .join(
            suffixes.selectExpr("tail_id AS left_id", "set_id AS left_set"), "left_id"
        )
        .join(
            suffixes.selectExpr("tail_id AS right_id", "set_id AS right_set"),
            "right_id",
        )
        .filter("left_set <> right_set")
        .groupBy(
            F.least("left_set", "right_set").alias("a"),
            F.greatest("left_set", "right_set").alias("b"),
        )
        .agg(F.max("similarity").alias("similarity"))
    )


def build_similarity_edges(
    set_items: DataFrame, threshold: float, tails_per_tile: int = SUFFIXES_PER_TILE
) -> DataFrame:
    """Build edges (``a``, ``b``) with the same connected components as ``find_similar_pairs``.

    If two suffixes match, all sets with either suffix are connected. Linking each set to its suffix's representative
    is therefore enough, and avoids enumerating every pair in a clique.
    """
    sets = _build_ordered_sets(set_items)
    suffixes = _generate_suffixes(sets, threshold)
    matches = materialize(
        _find_matching_suffixes(sets, suffixes, threshold, tails_per_tile)
    )
    matched_ids = matches.select(
        F.explode(F.array("left_id", "right_id")).alias("tail_id")
    ).distinct()
    representatives = (
        _deduplicate_suffixes(suffixes)
        .join(matched_ids, "tail_id", "left_semi")
        .select("tail_id", "delegate")
    )
    member_edges = lookup(suffixes, representatives, ["tail_id"]).selectExpr(
        "set_id AS a", "delegate AS b"
    )
    return member_edges.union(matches.select("left_delegate", "right_delegate"))


def find_nearest_sets(
    set_items: DataFrame,
    is_candidate: Column,
    approx_ratio: float,
    tails_per_tile: int = SUFFIXES_PER_TILE,
) -> DataFrame:
    """Return each query set's approximate nearest candidate as ``match_id``, with their exact ``similarity``.

    ``is_candidate`` is a predicate on ``set_id``; the remaining sets are queries. Queries that share no item with a
    candidate are omitted. Each match is at least ``approx_ratio`` times as similar as the best possible match.
    Initial matches need no pairwise comparison, and only suffixes that could exceed the initial similarity divided by
    ``approx_ratio`` are then compared.
    """
    sets = _build_ordered_sets(set_items)
    suffixes = _generate_suffixes(sets, threshold=0.0)
    queries = suffixes.filter(~is_candidate)
    candidates = suffixes.filter(is_candidate)
    initial_matches = materialize(_find_initial_matches(queries, candidates))

    max_lengths = candidates.groupBy("item").agg(F.max("length").alias("longest"))
    viable_queries = materialize(
        lookup(queries, max_lengths, ["item"])
        .join(
            initial_matches.select(
                "set_id", (F.col("match.similarity") / approx_ratio).alias("to_beat")
            ),
            "set_id",
        )
        .filter("least(length, longest) / size > to_beat")
    )
    bounds = viable_queries.groupBy("item").agg(
        F.max("length").alias("longest"), F.min("to_beat").alias("to_beat")
    )
    viable_candidates = lookup(candidates, bounds, ["item"]).filter(
        "least(length, longest) / size > to_beat"
    )
    best_per_suffix = (
        _compare_suffixes(
            _with_suffix_items(viable_queries, sets),
            _with_suffix_items(viable_candidates, sets),
            tails_per_tile,
        )
        .groupBy(F.col("left_id").alias("tail_id"))
        .agg(F.expr("max(struct(similarity, right_delegate AS match_id)) AS match"))
    )
    matches = (
        lookup(viable_queries, best_per_suffix, ["tail_id"])
        .select("set_id", "match")
        .union(initial_matches)
    )
    return (
        matches.groupBy("set_id")
        .agg(F.max("match")["match_id"].alias("match_id"))
        .join(
            sets.selectExpr("set_id", "size AS left_size", "shared AS left_items"),
            "set_id",
        )
        .join(
            sets.selectExpr(
                "set_id AS match_id", "size AS right_size", "shared AS right_items"
            ),
            "match_id",
        )
        .withColumn(
            "similarity",
            _jaccard(F.size(F.array_intersect("left_items", "right_items"))),
        )
        .select("set_id", "match_id", "similarity")
    )


def _find_initial_matches(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find each query set's best match among the smallest candidates that share one of its items or suffixes.

    The returned similarity is a lower bound.
    """
    key_expr = "stack(2, item, 1, tail_hash, length) AS (mark, overlap)"
    smallest_candidates = (
        candidates.selectExpr("set_id", "size", key_expr)
        .groupBy("mark")
        .agg(F.expr("min(struct(size AS right_size, set_id AS match_id)) AS smallest"))
    )
    return (
        lookup(
            queries.selectExpr("set_id", "size AS left_size", key_expr),
            smallest_candidates,
            ["mark"],
        )
        .select("*", "smallest.*")
        .groupBy("set_id")
        .agg(
            F.max(
                F.struct(_jaccard(F.col("overlap")).alias("similarity"), "match_id")
            ).alias("match")
        )
    )


def _build_ordered_sets(set_items: DataFrame) -> DataFrame:
    """Return each set's ``size`` and the 64-bit hashes of its items ``shared`` with other sets, rarest first."""
    hashed_items = materialize(
        set_items.select("set_id", F.xxhash64("item").alias("item"))
    )
    frequencies = hashed_items.groupBy("item").agg(F.count("*").alias("frequency"))
    return materialize(
        lookup(hashed_items, frequencies, ["item"])
        .groupBy("set_id")
        .agg(
            F.count("*").alias("size"),
            F.expr(
                "sort_array(collect_list(struct(frequency, item)) FILTER (WHERE frequency > 1)).item AS shared"
            ),
        )
    )


def _generate_suffixes(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the first ``item``, ``length`` and hash of each suffix long enough to reach ``threshold``.

    ``tail_id`` also depends on the size of the set.
    """
    suffix_window = Window.partitionBy("set_id").orderBy("length")
    return materialize(
        sets.selectExpr(
            "set_id", "size", "posexplode(reverse(shared)) AS (after, item)"
        )
        .selectExpr("set_id", "size", "item", "after + 1 AS length")
        .withColumn("tail_hash", F.bit_xor("item").over(suffix_window))
        .filter(F.col("length") / F.col("size") >= threshold)
        .withColumn(
            "tail_id", F.expr("unhex(md5(concat_ws(' ', size, item, tail_hash)))")
        )
    )


def _deduplicate_suffixes(suffixes: DataFrame) -> DataFrame:
    """Return one row per suffix and set size, with the minimum ``set_id`` as its representative (``delegate``)."""
    return suffixes.groupBy("tail_id", "size", "item", "length").agg(
        F.min("set_id").alias("delegate")
    )


def _with_suffix_items(suffixes: DataFrame, sets: DataFrame) -> DataFrame:
    """Deduplicate the suffixes and add their items as the ``tail`` array column."""
    unique_suffixes = _deduplicate_suffixes(suffixes).join(
        sets.selectExpr("set_id AS delegate", "shared"), "delegate"
    )
    return unique_suffixes.withColumn(
        "tail", F.expr("slice(shared, -length, length)")
    ).drop("shared")


def _find_matching_suffixes(
    sets: DataFrame, suffixes: DataFrame, threshold: float, tails_per_tile: int
) -> DataFrame:
    unique_suffixes = _with_suffix_items(suffixes, sets)
    upper_bound = _jaccard(F.least(F.size("left_tail"), F.size("right_tail")))
    return (
        _compare_suffixes(unique_suffixes, unique_suffixes, tails_per_tile)
        .filter(
            F.expr("left_id <= right_id")
            & (upper_bound >= threshold)
            & (F.col("similarity") >= threshold)
        )
        .drop("left_tail", "right_tail")
    )


def _compare_suffixes(
    left: DataFrame, right: DataFrame, tails_per_tile: int
) -> DataFrame:
    """Join suffixes on their first item and compute a lower bound on their sets' ``similarity``."""
    tile_counts = (
        left.select("item")
        .union(right.select("item"))
        .groupBy("item")
        .agg(F.ceil(F.count("*") / tails_per_tile).cast("int").alias("tiles"))
    )

    def assign_tiles(suffixes: DataFrame, side: str, other_side: str) -> DataFrame:
        return lookup(suffixes, tile_counts, ["item"]).selectExpr(
            "item",
            f"pmod(hash(tail_id), tiles) AS {side}_tile",
            f"explode(sequence(0, tiles - 1)) AS {other_side}_tile",
            f"tail_id AS {side}_id",
            *[f"{name} AS {side}_{name}" for name in ("size", "tail", "delegate")],
        )

    pairs = assign_tiles(left, "left", "right").join(
        assign_tiles(right, "right", "left"), ["item", "left_tile", "right_tile"]
    )
    return pairs.withColumn(
        "similarity", _jaccard(F.size(F.array_intersect("left_tail", "right_tail")))
    )


def _jaccard(overlap: Column) -> Column:
    return overlap / (F.col("left_size") + F.col("right_size") - overlap)
