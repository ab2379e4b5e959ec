"""Stack trace analysis: root causes, signatures and near-duplicate clustering.

``blocks`` is the output of ``operators.traces.complete_blocks``.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize
from logtriage.distributed.components import with_component
from logtriage.distributed.joins import lookup
from logtriage.distributed.similarity import find_similar_pairs, build_similarity_edges
from logtriage.functions.traces import extract_cause_types, extract_frame_names
from logtriage.keys import APPLICATION_KEY, ATTEMPT_KEY, CONTAINER_KEY

NEAR_DUPLICATE_THRESHOLD = 0.8


def root_causes(blocks: DataFrame) -> DataFrame:
    """Extract each trace's ``Caused by`` chain and its innermost exception."""
    return blocks.withColumn(
        "chain", F.concat(F.array("error_type"), extract_cause_types("block_text"))
    ).selectExpr(
        *CONTAINER_KEY,
        "marker",
        "error_type",
        "size(chain) - 1 AS cause_count",
        "element_at(chain, -1) AS root_type",
        "array_join(chain, ' > ') AS cause_chain",
    )


def trace_signatures(blocks: DataFrame, depth: int = 5) -> DataFrame:
    """Count traces by exception and top ``depth`` frames, so that messages and line numbers do not split a bug."""
    top_frames = F.array_join(
        F.slice(extract_frame_names("block_text"), 1, depth), " "
    ).alias("top_frames")
    return (
        blocks.groupBy("error_type", top_frames, *ATTEMPT_KEY)
        .count()
        .groupBy("error_type", "top_frames")
        .agg(
            F.sum("count").alias("traces"),
            F.count("*").alias("attempts"),
            F.count_distinct(*APPLICATION_KEY).alias("applications"),
        )
    )


def find_frequent_frames(
    blocks: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return every frame with at least ``min_share`` of all frame lines, and none below ``min_share - tolerance``.

    Each task keeps a fixed-size frequent-items sketch. Its count error is less than ``4 / sketch_size`` of all lines,
    and the sketch is sized so that this bound is half the tolerance.
    """
    top_k = math.ceil(1 / (min_share - tolerance))
    sketch_size = math.ceil(8 / tolerance)
    return (
        blocks.select(F.explode(extract_frame_names("block_text")).alias("frame_name"))
        .agg(
            F.count("*").alias("lines"),
            F.expr(f"approx_top_k(frame_name, {top_k}, {sketch_size}) AS top"),
        )
        .select("lines", F.inline("top"))
        .filter(F.col("count") >= (min_share - tolerance / 2) * F.col("lines"))
        .selectExpr("item AS frame_name", "count AS occurrences")
    )


def count_trace_shapes(blocks: DataFrame) -> DataFrame:
    """Count ``traces`` per ``shape``, the sorted set of distinct frame names in a trace."""
    shape = F.array_join(
        F.sort_array(F.array_distinct(extract_frame_names("block_text"))), " "
    )
    shape_counts = blocks.groupBy(shape.alias("shape")).agg(
        F.count("*").alias("traces")
    )
    return (
        materialize(shape_counts)
        .filter("shape <> ''")
        .withColumn("set_id", F.unhex(F.md5("shape")))
    )


def find_similar_traces(
    blocks: DataFrame, threshold: float = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Return all pairs of distinct shapes whose frame sets have a similarity of at least ``threshold``."""
    shapes = count_trace_shapes(blocks)
    pairs = find_similar_pairs(_explode_frames(shapes), threshold)
    for side in ("a", "b"):
        pairs = lookup(
            pairs,
            shapes.selectExpr(f"set_id AS {side}", f"shape AS {side}_text"),
            [side],
        )
    return pairs.selectExpr(
        "least(a_text, b_text) AS shape_a",
        "greatest(a_text, b_text) AS shape_b",
        "similarity",
    )


def cluster_trace_shapes(
    blocks: DataFrame, threshold: float = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Label each shape with its ``family``, the smallest shape in its connected component of near duplicates."""
    shapes = count_trace_shapes(blocks)
    members = with_component(
        shapes, "set_id", build_similarity_edges(_explode_frames(shapes), threshold)
    )
    families = members.groupBy("component").agg(
        F.min("shape").alias("family"),
        F.count("*").alias("family_shapes"),
        F.sum("traces").alias("family_traces"),
    )
    return lookup(members, families, ["component"]).drop("component", "set_id")


def _explode_frames(shapes: DataFrame) -> DataFrame:
    return shapes.select("set_id", F.explode(F.split("shape", " ")).alias("item"))
