"""Exact top-k inner product search over integer vectors, using dual cover trees.

Queries and data share one index: each vector is assigned to its nearest centroid, and the resulting cells form the top
level of the trees and serve as the Spark partition key. Each query first searches its own cell and uses its k-th best
score as a threshold. It then probes only the cells whose covering radius allows a score that high. Within a cell, a
cover tree of the queries is searched against a cover tree of the data (see ``cover_tree``).

Pruning effectiveness depends on the data. Vectors spread evenly over many dimensions allow little pruning, so the cost
approaches an all-pairs comparison, distributed over tiles of bounded size.

The trees use 64-bit arithmetic. Pairs with a vector whose norm could cause overflow are handled by ``long_vectors``,
which is also exact.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize_as_table
from logtriage.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    slice_by_row_count,
    to_struct_array,
)
from logtriage.llm.cover_tree import NO_SCORE, DualTreeSearch, score_bound
from logtriage.llm.long_vectors import as_wide_score, long_vector_matches
from logtriage.llm.vectors import (
    as_matrix,
    get_matrix_shape,
    rank_matches,
    sample_vectors,
    search_tiles,
    filter_valid_vectors,
    with_score_threshold,
)

# Two vectors whose squared norms are below this have an inner product that fits in 64 bits.
_MAX_SQUARED_NORM = 9.2e18


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    count: int,
    scale: float,
    rows_per_tile: int = 4096,
    max_cells: int = 8192,
) -> DataFrame:
    """Return up to ``count`` top matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Each component ``x`` is quantized to ``floor(scale * x)``. Rows without an id or a finite vector are dropped,
    duplicate rows count once and other columns are ignored. A query never matches its own id, and ties go to the
    smaller id. Vectors with fewer dimensions are zero-padded. Ranking uses exact scores of any magnitude; a ``score``
    that overflows 64 bits is returned as null. The result is empty if either input is empty.

    ``rows_per_tile`` and ``max_cells`` affect only performance; ``max_cells`` caps the centroids sent to every task.
    """
    queries = _with_overflow_flag(queries, scale)
    data = _with_overflow_flag(data, scale)
    tree_matches = _tree_matches(
        _quantize(queries, scale),
        _quantize(data, scale),
        count,
        rows_per_tile,
        max_cells,
    )
    long_matches = long_vector_matches(queries, data, count, scale, rows_per_tile)
    matches = tree_matches.select(
        "query_id", "vec_id", as_wide_score("score").alias("score")
    ).union(long_matches)
    return rank_matches(matches, count).withColumn("score", F.col("score.value"))


def _with_overflow_flag(vectors: DataFrame, scale: float) -> DataFrame:
    """Filter to valid vectors and add ``is_long``, which flags those whose scores could overflow 64 bits."""
    scaled = F.transform("embedding", lambda x: x * float(scale))
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return materialize_as_table(
        filter_valid_vectors(vectors).withColumn(
            "is_long", squared_norm >= _MAX_SQUARED_NORM
        )
    )


def _quantize(vectors: DataFrame, scale: float) -> DataFrame:
    """Drop vectors flagged ``is_long`` and quantize the rest to integers."""
    quantized = F.transform("embedding", lambda x: F.floor(x * float(scale)))
    return vectors.filter("NOT is_long").select("vec_id", quantized.alias("embedding"))


def _tree_matches(
    queries: DataFrame, data: DataFrame, count: int, rows_per_tile: int, max_cells: int
) -> DataFrame:
    """Return ranked matches for integer vectors whose scores all fit in 64 bits."""
    num_rows, dim = get_matrix_shape(data)
    if not num_rows:
        return rank_matches(
            data.selectExpr("vec_id AS query_id", "vec_id", "0L AS score"), count
        )
    num_cells = min(math.ceil(num_rows / rows_per_tile), max_cells)
    centroids = as_matrix(sample_vectors(data, num_cells, seed=0)["embedding"], dim)
    data, queries = _assign_cells(data, centroids), _assign_cells(queries, centroids)

    def search_tile(query_tile: pa.Table, data_tile: pa.Table) -> pa.Table:
        matches = np.zeros((3, 0), np.int64)
        if len(query_tile) and len(data_tile):
            query_arrays, data_arrays = [
                (tile["vec_id"].to_numpy(), as_matrix(tile["embedding"], dim, np.int64))
                for tile in (query_tile, data_tile)
            ]
            matches = DualTreeSearch(
                *query_arrays, query_tile["floor"].to_numpy(), *data_arrays, count
            ).run()
        return pa.table(list(matches), names=["query_id", "vec_id", "score"])

    def search_cells(probes: DataFrame) -> DataFrame:
        cols = ["cell", "vec_id", "embedding"]
        return search_tiles(
            probes.select(*cols, "floor"),
            data.select(*cols),
            search_tile,
            "long",
            rows_per_tile,
        )

    initial_matches = materialize_as_table(
        rank_matches(search_cells(queries.withColumn("floor", F.lit(NO_SCORE))), count)
    )
    with_threshold = with_score_threshold(queries, initial_matches, count, NO_SCORE)
    return rank_matches(
        initial_matches.drop("rank").union(
            search_cells(_explode_candidate_cells(with_threshold, data, centroids))
        ),
        count,
    )


def _assign_cells(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the ``cell`` of the nearest centroid and the ``distance`` to it."""
    half_squared_norms = (centroids**2).sum(axis=1) / 2

    def find_nearest_centroid(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for embeddings in slice_by_row_count(batches):
            points = as_matrix(embeddings, centroids.shape[1])
            cell = (points @ centroids.T - half_squared_norms).argmax(axis=1)
            yield to_struct_array(
                cell=cell, distance=np.linalg.norm(points - centroids[cell], axis=1)
            )

    assigned = vectors.withColumn(
        "home",
        F.arrow_udf(find_nearest_centroid, "cell long, distance double")("embedding"),
    )
    return materialize_as_table(assigned.select("vec_id", "embedding", "home.*"))


def _explode_candidate_cells(
    queries: DataFrame, data: DataFrame, centroids: np.ndarray
) -> DataFrame:
    """Explode each query to one row per cell, other than its own, that could contain a score of at least ``floor``."""
    norms = np.linalg.norm(centroids, axis=1)
    radii = np.zeros(len(centroids))
    for cell, radius in data.groupBy("cell").max("distance").collect():
        radii[cell] = radius

    def find_candidate_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_by_row_count(batches):
            points = as_matrix(batch.field("embedding"), centroids.shape[1])
            bounds = score_bound(
                points @ centroids.T,
                np.linalg.norm(points, axis=1, keepdims=True),
                0,
                norms,
                radii,
            )
            is_candidate = bounds >= batch.field("floor").to_numpy()[:, None]
            yield to_list_array(
                np.nonzero(is_candidate)[1], sizes_to_offsets(is_candidate.sum(axis=1))
            )

    candidate_cells = F.arrow_udf(find_candidate_cells, "array<long>")(
        F.struct("embedding", "floor")
    )
    with_candidates = materialize_as_table(queries.withColumn("cells", candidate_cells))
    return with_candidates.withColumn(
        "cell", F.expr("explode(array_remove(cells, cell))")
    )
