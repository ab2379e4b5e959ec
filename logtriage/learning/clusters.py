"""Cluster the failures that the rules classify as unknown, as a starting point for new rules.

Each attempt is treated as a binary vector over warning and error templates. Clustering is divisive and monothetic:
all attempts start in one cluster, and each cluster is split on its highest-variance template. A cluster is therefore
defined by a few boolean conditions, which translate directly into a rule.
The algorithm uses only counts, so it needs no in-memory vectors, vocabulary limit or random initialization.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize_as_table
from logtriage.distributed.joins import lookup
from logtriage.keys import ATTEMPT_KEY
from logtriage.learning.features import FailureFeatures
from logtriage.operators.rules import Category


def cluster_unknown_failures(
    failures: FailureFeatures, max_clusters: int = 8
) -> DataFrame:
    """Return ``template_count`` and ``cluster_no`` for each unknown failure, using up to ``max_clusters`` clusters."""
    unknown_attempts = failures.attempts.filter(
        F.col("category") == int(Category.UNKNOWN)
    ).select(*ATTEMPT_KEY)
    templates = lookup(failures.templates, unknown_attempts, ATTEMPT_KEY, "left_semi")
    # Add a null-template row per attempt so that attempts with no templates are still counted.
    assignments = materialize_as_table(
        templates.unionByName(unknown_attempts, allowMissingColumns=True)
    )
    assignments = assignments.withColumn("cluster_no", F.lit(0))
    num_clusters = 1
    while num_clusters < max_clusters and (
        splits := _find_best_splits(assignments, max_clusters - num_clusters)
    ):
        assignments = materialize_as_table(
            _split(assignments, splits, first_new_no=num_clusters)
        )
        num_clusters += len(splits)
    counts = assignments.groupBy(*ATTEMPT_KEY, "cluster_no").agg(
        F.count("template").cast("int").alias("template_count")
    )
    return counts.select(*ATTEMPT_KEY, "template_count", "cluster_no")


def _find_best_splits(assignments: DataFrame, max_splits: int) -> list[Row]:
    """Return up to ``max_splits`` clusters, each with its best split template, by descending sum of squares."""
    counts = assignments.groupBy("cluster_no", "template").count()
    cluster_sizes = counts.filter("template IS NULL").selectExpr(
        "cluster_no", "count AS size"
    )
    # Safe to broadcast: one row per cluster.
    return (
        counts.join(F.broadcast(cluster_sizes), "cluster_no")
        .filter("count < size")
        .groupBy("cluster_no")
        .agg(
            F.expr(
                "max(struct(count / size * (size - count) AS squares, template)) AS best"
            )
        )
        .orderBy(F.desc("best"), "cluster_no")
        .select("cluster_no", "best.template")
        .take(max_splits)
    )


def _split(assignments: DataFrame, splits: list[Row], first_new_no: int) -> DataFrame:
    """Reassign attempts that logged their cluster's split template to a new cluster."""
    split_exprs = [
        F.when(
            (F.col("cluster_no") == split.cluster_no)
            & (F.col("template") == split.template),
            new_cluster_no,
        )
        for new_cluster_no, split in enumerate(splits, start=first_new_no)
    ]
    reassignments = assignments.select(
        *ATTEMPT_KEY, F.coalesce(*split_exprs).alias("new_no")
    ).filter("new_no IS NOT NULL")
    joined_df = lookup(assignments, reassignments, ATTEMPT_KEY, "left")
    return joined_df.select(
        *ATTEMPT_KEY, "template", F.coalesce("new_no", "cluster_no").alias("cluster_no")
    )
