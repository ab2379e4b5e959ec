"""Propose simple overrides to the built-in rules from manually labeled attempts.

Each proposal has the form "where rule R fires and CONDITION holds, the category is C". Proposals are learned by
sequential covering (Clark and Niblett, 1989): select the most precise condition per rule, remove the attempts it
covers, and repeat. Each iteration searches all rules at once with a single aggregation over the labeled attempts.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize, materialize_as_table
from logtriage.distributed.joins import lookup
from logtriage.distributed.ordered import top_rows
from logtriage.keys import ATTEMPT_KEY
from logtriage.learning.features import FailureFeatures, with_train_test_split
from logtriage.operators.rules import Category

ALWAYS = "always"


def propose_rules(
    failures: FailureFeatures,
    labels: DataFrame,
    max_per_rule: int = 3,
    min_support: int = 3,
    min_precision: float = 0.6,
) -> DataFrame:
    """Return up to ``max_per_rule`` proposals for each rule, to be applied in ``proposal_no`` order.

    A proposal must correctly classify at least ``min_support`` training attempts and reach ``min_precision``. The test
    columns compare its precision on held-out applications with that of the rule it would override.
    """
    remaining_df = materialize_as_table(_generate_conditions(failures, labels))
    proposals = []
    for proposal_no in range(1, max_per_rule + 1):
        best_conditions = materialize_as_table(
            _select_best_conditions(remaining_df, min_support, min_precision)
        )
        proposals.append(best_conditions.withColumn("proposal_no", F.lit(proposal_no)))
        if proposal_no == max_per_rule or best_conditions.isEmpty():
            break
        # Safe to broadcast: at most one row per rule.
        covered_df = remaining_df.join(
            F.broadcast(best_conditions), ["rule_no", "condition"], "left_semi"
        )
        remaining_df = materialize_as_table(
            remaining_df.join(covered_df.select(*ATTEMPT_KEY), ATTEMPT_KEY, "left_anti")
        )
    return reduce(DataFrame.union, proposals).selectExpr(
        "rule_no",
        "proposal_no",
        "condition",
        "category AS rule_category",
        "label AS proposed_category",
        "train_attempts",
        "train_hits / train_attempts AS train_precision",
        "test_attempts",
        "try_divide(test_hits, test_attempts) AS test_precision",
        "try_divide(test_rule_hits, test_attempts) AS test_rule_precision",
    )


def _generate_conditions(failures: FailureFeatures, labels: DataFrame) -> DataFrame:
    """Generate each labeled attempt's candidate conditions: always true, one trait, a trait pair, or one template."""
    labeled_df = materialize(
        with_train_test_split(failures.attempts, labels).filter("label IS NOT NULL")
    )
    base_cols = [*ATTEMPT_KEY, "rule_no", "category", "label", "subset"]
    trait_pairs_sql = """flatten(transform(traits, (trait, index) -> transform(slice(traits, 1, index),
        earlier -> struct(concat(earlier, ' and ', trait) AS condition, 2 AS terms))))"""
    single_traits_sql = (
        "transform(traits, trait -> struct(trait AS condition, 1 AS terms))"
    )
    always_sql = f"array(struct('{ALWAYS}' AS condition, 0 AS terms))"
    trait_conditions = labeled_df.selectExpr(
        *base_cols,
        f"inline(concat({always_sql}, {single_traits_sql}, {trait_pairs_sql}))",
    )
    template_conditions = lookup(
        failures.templates, labeled_df, ATTEMPT_KEY
    ).selectExpr(
        *base_cols, "concat('a container logs ', template) AS condition", "1 AS terms"
    )
    return trait_conditions.union(template_conditions)


def _select_best_conditions(
    conditions: DataFrame, min_support: int, min_precision: float
) -> DataFrame:
    # Each window partition has at most nine rows, one per label.
    condition_window = Window.partitionBy("rule_no", "condition")
    candidates = (
        conditions.groupBy("rule_no", "category", "condition", "terms", "label")
        .agg(
            F.expr("count_if(subset = 'train') AS train_hits"),
            F.expr("count_if(subset = 'test') AS test_hits"),
        )
        .withColumns(
            {
                "train_attempts": F.sum("train_hits").over(condition_window),
                "test_attempts": F.sum("test_hits").over(condition_window),
                "test_rule_hits": F.sum(
                    F.expr("if(label = category, test_hits, 0)")
                ).over(condition_window),
            }
        )
        .filter("label <> category")
        .filter(
            F.col("train_hits")
            >= F.greatest(F.lit(min_support), min_precision * F.col("train_attempts"))
        )
    )
    laplace_precision = (F.col("train_hits") + 1) / (
        F.col("train_attempts") + len(Category)
    )
    order_by = [laplace_precision.desc(), "terms", "condition", "label"]
    return top_rows(candidates, ["rule_no"], order_by, 1, "rank").drop("rank")
