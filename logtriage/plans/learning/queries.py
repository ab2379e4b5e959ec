"""Queries for category and risk prediction, clustering, similarity, anomaly scoring, and template and rule mining."""

from pyspark.sql import DataFrame, SparkSession

from logtriage.distributed.checkpoints import new_work_dir
from logtriage.learning import (
    anomalies,
    category,
    clusters,
    neighbours,
    proposals,
    risk,
    templates,
)
from logtriage.learning.features import extract_failure_features
from logtriage.plans.inputs import Inputs

TEST_PERIOD_START = "2025-03-20 00:00:00"


def learned_failure_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the labels and predict every failure's error category, including those the rules classify as unknown."""
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or new_work_dir(spark, "category")
    return category.train_category_model(
        extract_failure_features(inputs.sections), inputs.labels, output_dir
    )


def learned_failure_risk(
    spark: SparkSession,
    data_dir: str,
    split_at: str = TEST_PERIOD_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each attempt's failure probability from its user and application history as of launch time."""
    output_dir = output_dir or new_work_dir(spark, "risk")
    return risk.train_risk_model(Inputs(spark, data_dir).lines, split_at, output_dir)


def unknown_failure_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the failures that the rules classify as unknown, using their warnings and errors."""
    return clusters.cluster_unknown_failures(
        extract_failure_features(Inputs(spark, data_dir).sections)
    )


def similar_labeled_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unlabeled failure, return the most similar labeled failure and its label."""
    inputs = Inputs(spark, data_dir)
    return neighbours.find_similar_labeled_failures(inputs.sections, inputs.labels)


def log_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each container log's message sequence is, using successful attempts as the baseline."""
    return anomalies.log_anomaly_scores(Inputs(spark, data_dir).sections)


def learned_log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn line templates from the ResourceManager and container logs, with parser coverage for each template."""
    inputs = Inputs(spark, data_dir)
    return templates.learn_log_templates(inputs.lines, inputs.records)


def learned_triage_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose interpretable rules from the labels for failures that are misclassified or classified as unknown."""
    inputs = Inputs(spark, data_dir)
    return proposals.propose_rules(
        extract_failure_features(inputs.sections), inputs.labels
    )
