"""Shared vector search utilities: validation, bounded sampling, size-bounded tiling and ranking."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from logtriage.distributed.ordered import top_rows
from logtriage.llm.batches import find_run_starts
from logtriage.llm.fitting import sample_by_hash


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and a finite vector, deduplicated by id.

    If several vectors share an id, the first in sort order is kept.
    """
    valid_vectors = vectors.select("vec_id", "embedding").filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))"
    )
    return valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def get_matrix_shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension (at least 1)."""
    return tuple(
        vectors.selectExpr("count(*)", "greatest(max(size(embedding)), 1)").first()
    )


def sample_vectors(vectors: DataFrame, max_rows: int, seed: int) -> pa.Table:
    """Sample up to ``max_rows`` rows in a pseudorandom order that depends only on their ids and the seed."""
    return sample_by_hash(vectors, "vec_id", max_rows, seed).toArrow()


def as_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dim: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert embeddings to a matrix with one row per vector, truncated or zero-padded to ``dim`` columns."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dim)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return np.ascontiguousarray(matrix[:, :dim])


def search_tiles(
    queries: DataFrame,
    data: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
    rows_per_tile: int,
) -> DataFrame:
    """Apply ``search_fn`` to the queries and data of each ``cell``, in tiles of about ``rows_per_tile`` rows per side.

    Both sides of a skewed cell are hash-partitioned by id, and each pair of query and data partitions forms one tile.
    The caller must bound the number of cells, since the per-cell partition counts are broadcast.
    """

    def count_partitions(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / rows_per_tile).alias(output_col)
        )

    partition_counts = F.broadcast(
        count_partitions(queries, "query_parts").join(
            count_partitions(data, "data_parts"), "cell"
        )
    )

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        replicated = df.join(partition_counts, "cell").selectExpr(
            *df.columns,
            f"pmod(xxhash64(vec_id), {side}_parts) AS {side}_part",
            f"explode(sequence(0L, {other_side}_parts - 1)) AS {other_side}_part",
        )
        return replicated.groupBy("cell", "query_part", "data_part")

    tiles = group_by_tile(queries, "query", "data").cogroup(
        group_by_tile(data, "data", "query")
    )
    return tiles.applyInArrow(
        search_fn, f"query_id long, vec_id long, score {score_type}"
    )


def top_k_per_group(
    groups: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's top ``k`` scores, ordered by group and rank. Ties go to the smaller id."""
    order = np.lexsort((ids, -scores, groups))
    offsets = np.append(find_run_starts(groups[order]), len(order))
    return order[np.arange(len(order)) - np.repeat(offsets[:-1], np.diff(offsets)) < k]


def rank_matches(matches: DataFrame, k: int, *extra_columns: str) -> DataFrame:
    """Return each query's top ``k`` matches with a 1-based ``rank``. Ties go to the smaller id."""
    top_matches = top_rows(
        matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score", *extra_columns)


def with_score_threshold(
    queries: DataFrame, matches: DataFrame, k: int, default: float
) -> DataFrame:
    """Add ``floor``, the minimum score for a new match: the query's score at rank ``k``, or ``default`` if it has none."""
    thresholds = matches.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    return queries.join(thresholds, "vec_id", "left").withColumn(
        "floor", F.coalesce("floor", F.lit(default))
    )
