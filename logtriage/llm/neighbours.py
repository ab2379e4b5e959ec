"""Approximate nearest-neighbour search by inner product over learned partitions.

A classifier (see ``partition_router``) assigns each row to one partition and routes each query to its most probable
partitions, where candidates are scored exactly. The number of probes is calibrated rather than configured: a
brute-force scan of the whole table finds the true neighbours of a sample of rows, and the index uses the fewest probes
that reach the target recall on that sample.

Search runs in two passes. The first probes a query's top few partitions; the second probes the others and returns only
rows that can improve on the first-pass results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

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
from logtriage.llm.partition_router import Router, fit_router
from logtriage.llm.vectors import (
    as_matrix,
    top_k_per_group,
    get_matrix_shape,
    rank_matches,
    sample_vectors,
    search_tiles,
    filter_valid_vectors,
    with_score_threshold,
)

_SAMPLE_ROWS_PER_PARTITION = 32
_QUERY_BATCH_SIZE = 128
# Relative to the vector norms; far larger than any floating-point error caused by summation order.
_SCORE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class IndexSettings:
    """Partitions are learned from at most ``sample_rows`` rows, and recall is measured on ``calibration_rows`` rows.

    The number of partitions is the square root of the table's row count, capped by what the sample size can support.
    """

    sample_rows: int = 16_384
    calibration_rows: int = 512
    recall: float = 0.95
    rows_per_tile: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class PartitionIndex:
    """All valid ``rows`` with their partition (``cell``), and the top-``count`` ``recall`` measured with ``probes``."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray
    count: int
    probes: int
    recall: float
    settings: IndexSettings


def build_index(
    vectors: DataFrame, count: int, settings: IndexSettings = IndexSettings()
) -> PartitionIndex:
    """Build an index for finding the ``count`` nearest neighbours.

    Rows with a null id or a null, zero or non-finite vector are excluded. Rows are deduplicated, shorter vectors are
    zero-padded, and other columns are ignored. Empty input produces an index that returns no matches.
    """
    valid_df = materialize_as_table(_filter_nonzero_vectors(vectors))
    num_rows, dim = get_matrix_shape(valid_df)
    sample = as_matrix(
        sample_vectors(valid_df, settings.sample_rows, settings.seed)["embedding"], dim
    )
    num_partitions = max(
        1, min(math.isqrt(num_rows), len(sample) // _SAMPLE_ROWS_PER_PARTITION)
    )
    router = fit_router(
        sample if num_rows else np.ones((1, dim)), num_partitions, settings.seed
    )

    def assign_partitions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for embeddings in slice_by_row_count(batches):
            yield pa.array(router.logits(as_matrix(embeddings, dim)).argmax(axis=1))

    indexed_df = materialize_as_table(
        valid_df.withColumn("cell", F.arrow_udf(assign_partitions, "long")("embedding"))
    )
    partition_sizes = np.zeros(num_partitions, np.int64)
    for partition_id, size in indexed_df.groupBy("cell").count().collect():
        partition_sizes[partition_id] = size
    recalls = _recall_by_probes(indexed_df, router, count, settings)
    num_probes = int(np.searchsorted(recalls, min(settings.recall, 1.0))) + 1
    return PartitionIndex(
        indexed_df,
        router,
        partition_sizes,
        count,
        num_probes,
        float(recalls[num_probes - 1]),
        settings,
    )


def nearest_neighbours(queries: DataFrame, index: PartitionIndex) -> DataFrame:
    """Return each valid query's approximate neighbours as ``query_id``, ``rank``, ``vec_id`` and the exact ``score``.

    A query never matches its own id, and ties are broken by ascending id. If the probed partitions hold too few rows,
    more are probed, so each query gets ``index.count`` neighbours unless the table is too small.
    """
    router = index.router
    partition_sizes = index.sizes
    count = index.count
    num_probes = index.probes
    dim = len(index.router.direct)

    def route_queries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for embeddings in slice_by_row_count(batches):
            order = _probing_order(router, as_matrix(embeddings, dim))
            probe_rank = np.arange(len(partition_sizes))
            rows_before = (
                np.cumsum(partition_sizes[order], axis=1) - partition_sizes[order]
            )
            in_first_pass = (probe_rank < math.isqrt(num_probes)) | (
                rows_before <= count
            )
            pass_masks = {
                "first": in_first_pass,
                "later": (probe_rank < num_probes) & ~in_first_pass,
            }
            yield to_struct_array(
                **{
                    name: to_list_array(order[mask], sizes_to_offsets(mask.sum(1)))
                    for name, mask in pass_masks.items()
                }
            )

    def rerank(query_tile: pa.Table, data_tile: pa.Table) -> pa.Table:
        return _top_k_matches(
            query_tile, query_tile["floor"].to_numpy(), data_tile, dim, count
        ).drop_columns("cell")

    def search_partitions(queries_df: DataFrame, pass_name: str) -> DataFrame:
        probes_df = queries_df.select(
            "vec_id",
            "embedding",
            "floor",
            F.explode(f"route.{pass_name}").alias("cell"),
        )
        return search_tiles(
            probes_df, index.rows, rerank, "double", index.settings.rows_per_tile
        )

    route_udf = F.arrow_udf(route_queries, "first array<long>, later array<long>")
    routed_df = materialize_as_table(
        _filter_nonzero_vectors(queries).withColumn("route", route_udf("embedding"))
    )
    first_pass_df = materialize_as_table(
        rank_matches(
            search_partitions(routed_df.withColumn("floor", F.lit(-math.inf)), "first"),
            count,
        )
    )
    return rank_matches(
        first_pass_df.drop("rank").union(
            search_partitions(
                with_score_threshold(routed_df, first_pass_df, count, -math.inf),
                "later",
            )
        ),
        count,
    )


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return filter_valid_vectors(vectors.filter("exists(embedding, x -> x <> 0)"))


def _probing_order(router: Router, points: np.ndarray) -> np.ndarray:
    return np.argsort(-router.logits(points), axis=1, kind="stable")


def _recall_by_probes(
    indexed_df: DataFrame, router: Router, count: int, settings: IndexSettings
) -> np.ndarray:
    """Return the recall on the calibration sample for each number of probes, starting at one."""
    dim, num_partitions = router.direct.shape
    queries = sample_vectors(
        indexed_df, settings.calibration_rows, settings.seed + 1
    ).sort_by("vec_id")
    min_scores = np.full(len(queries), -math.inf)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = _top_k_matches(queries, min_scores, queries.slice(0, 0), dim, count)
        for batch in slice_by_row_count(batches, settings.rows_per_tile):
            combined = pa.concat_tables(
                [
                    top_k,
                    _top_k_matches(queries, min_scores, pa.table(batch), dim, count),
                ]
            )
            top_k = combined.take(
                top_k_per_group(
                    *[
                        combined[name].to_numpy()
                        for name in ("query_id", "vec_id", "score")
                    ],
                    count,
                )
            )
        yield from top_k.to_batches()

    matches_df = indexed_df.mapInArrow(
        brute_force_search, "query_id long, vec_id long, score double, cell long"
    )
    ground_truth = rank_matches(matches_df, count, "cell").toArrow()
    if not len(ground_truth):
        return np.ones(num_partitions)
    probe_ranks = np.argsort(
        _probing_order(router, as_matrix(queries["embedding"], dim)), axis=1
    )
    query_idx = np.searchsorted(
        queries["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    return np.cumsum(
        np.bincount(
            probe_ranks[query_idx, ground_truth["cell"].to_numpy()],
            minlength=num_partitions,
        )
    ) / len(ground_truth)


def _top_k_matches(
    queries: pa.Table, min_scores: np.ndarray, data: pa.Table, dim: int, count: int
) -> pa.Table:
    """Return each query's top ``count`` rows of ``data`` that meet its score threshold.

    Candidates are shortlisted with a matrix product, then rescored component by component so that identical vectors
    tie exactly, regardless of their position in the data.
    """
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    query_vectors = as_matrix(queries["embedding"], dim)
    candidates = as_matrix(data["embedding"], dim)
    tolerance = (
        _SCORE_TOLERANCE
        * np.linalg.norm(query_vectors, axis=1, keepdims=True)
        * np.linalg.norm(candidates, axis=1).max(initial=0)
    )
    matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for start in range(
        0, len(query_vectors) if len(candidates) else 0, _QUERY_BATCH_SIZE
    ):
        block = slice(start, start + _QUERY_BATCH_SIZE)
        is_not_self = query_ids[block, None] != data_ids
        approx_scores = np.where(
            is_not_self, query_vectors[block] @ candidates.T, -np.inf
        )
        kth = max(len(candidates) - count, 0)
        thresholds = np.maximum(
            np.partition(approx_scores, kth, axis=1)[:, [kth]], min_scores[block, None]
        )
        query_idx, data_idx = np.nonzero(
            is_not_self & (approx_scores >= thresholds - tolerance[block])
        )
        query_idx += start
        scores = sum(
            left[query_idx] * right[data_idx]
            for left, right in zip(query_vectors.T, candidates.T)
        )
        top_k = top_k_per_group(query_idx, data_ids[data_idx], scores, count)
        matches.append((query_idx[top_k], data_idx[top_k], scores[top_k]))
    query_idx, data_idx, scores = map(np.concatenate, zip(*matches))
    partition_ids = data["cell"].take(data_idx)
    return pa.table(
        dict(
            query_id=query_ids[query_idx],
            vec_id=data_ids[data_idx],
            score=scores,
            cell=partition_ids,
        )
    )
