"""Exact top-k inner product search for pairs where a large vector norm could overflow a 64-bit score.

Floating-point products with error bounds prune most pairs in a tile. The remaining candidates are scored with
arbitrary-precision integers, so overflow depends only on the final score.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtriage.llm.vectors import as_matrix, search_tiles

# Wide scores sort in numeric order. Beyond 64 bits, value is null, digits holds the bytes and size their signed count.
_WIDE_TYPE = "struct<size: int, digits: binary, value: long>"
_WIDE_ARROW_TYPE = pa.struct(
    {"size": pa.int32(), "digits": pa.binary(), "value": pa.int64()}
)
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": _WIDE_ARROW_TYPE}
)


def as_wide_score(score_col: str) -> Column:
    """Convert a 64-bit score column to the wide score struct returned by ``long_vector_matches``."""
    return F.struct(
        F.lit(0).alias("size"),
        F.lit(b"").alias("digits"),
        F.col(score_col).alias("value"),
    )


def long_vector_matches(
    queries: DataFrame, data: DataFrame, count: int, scale: float, rows_per_tile: int
) -> DataFrame:
    """Return the top ``count`` pairs per query and tile where either vector ``is_long``, with wide scores."""

    def search(query_tile: pa.Table, data_tile: pa.Table) -> pa.Table:
        matches = (
            _search_tile(query_tile, data_tile, count, float(scale))
            if len(query_tile) and len(data_tile)
            else []
        )
        return pa.Table.from_pylist(matches, _MATCH_SCHEMA)

    # Every query probes cell 0 (is_long vectors). Queries flagged is_long also probe cell 1 (all other vectors).
    probes = queries.selectExpr(
        "vec_id", "embedding", "explode(sequence(0, int(is_long))) AS cell"
    )
    assigned_data = data.selectExpr("vec_id", "embedding", "int(NOT is_long) AS cell")
    return search_tiles(probes, assigned_data, search, _WIDE_TYPE, rows_per_tile)


def _search_tile(
    query_tile: pa.Table, data_tile: pa.Table, count: int, scale: float
) -> list[dict]:
    dim = pc.list_value_length(data_tile["embedding"]).to_numpy().max(initial=1)
    queries = as_matrix(query_tile["embedding"], dim)
    data = as_matrix(data_tile["embedding"], dim)
    quantize = np.frompyfunc(lambda x: _floor_of_product(scale, x), 1, 1)
    data_ids = data_tile["vec_id"].to_numpy()
    matches = []
    with np.errstate(over="ignore", invalid="ignore"):
        approx_data = np.floor(scale * data)
        exact_data = quantize(data)
        for query_id, query in zip(query_tile["vec_id"].to_pylist(), queries):
            non_self = np.flatnonzero(data_ids != query_id)
            candidates = non_self[
                _candidate_mask(np.floor(scale * query), approx_data[non_self], count)
            ]
            top_k = sorted(
                zip(
                    -(exact_data[candidates] @ quantize(query)),
                    data_ids[candidates].tolist(),
                )
            )[:count]
            matches += [
                {
                    "query_id": query_id,
                    "vec_id": vec_id,
                    "score": _encode_wide_score(-neg_score),
                }
                for neg_score, vec_id in top_k
            ]
    return matches


def _floor_of_product(scale: float, x: float) -> int:
    product = scale * x
    return math.floor(
        product if math.isfinite(product) else Fraction(scale) * Fraction(x)
    )


def _candidate_mask(query: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of rows that could rank in the top ``count``, including any whose float product overflows."""
    products = data @ query
    error_bounds = (
        np.abs(data) @ np.abs(query) * ((len(query) + 2) * np.finfo(np.float64).eps)
    )
    is_finite = np.isfinite(np.abs(products) + error_bounds)
    threshold = np.sort(np.where(is_finite, products - error_bounds, -np.inf))[
        -count:
    ].min(initial=np.inf)
    return ~is_finite | (products + error_bounds >= threshold)


def _encode_wide_score(score: int) -> tuple[int, bytes, int | None]:
    if -(2**63) <= score < 2**63:
        return 0, b"", score
    num_bytes = (score.bit_length() + 7) // 8
    return (
        num_bytes if score > 0 else -num_bytes,
        (score % 256**num_bytes).to_bytes(num_bytes),
        None,
    )
