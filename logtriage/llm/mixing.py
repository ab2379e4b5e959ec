"""Mixing sources to target weights by hierarchical budgeting, with built-in functions only.

The corpus is a tree of domains, languages and sources. A node can supply its tokens ``max_epochs`` times. Going down
the tree, each node shares its budget among its children by weight; what a child cannot supply goes to its siblings. A
shortage reaches a higher level only once all those siblings are used up too.

Each leaf then reads its documents in epochs, each in a seeded order of its own, until its budget is spent. Where the
last epoch ends is found without sorting the leaf: its order is that of a hash, whose top bits cut it into even slices.
Their token sums tell in which one the budget ends. That one is cut again, and only the last cut's documents are sorted.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize_as_table
from logtriage.llm.documents import doc_join_key, restore_columns, set_aside

_LEVELS = ("domain", "lang", "source")
# Two cuts into 256 slices leave some 150,000 of a leaf's ten billion documents.
_SLICE_BITS = (8, 16)


@dataclass(frozen=True)
class MixtureConfig:
    """``domains`` names each source's domain; any other source belongs to ``other_domain``.

    Weights are relative among siblings. A name without one, null included, weighs 1, and weight 0 leaves a branch out.
    ``total_tokens`` defaults to the size of the corpus. Tokens are words, split at white space.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    other_domain: str = "other"
    total_tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        weights = [
            weight for level in _LEVELS for weight in self.weights(level).values()
        ]
        if (
            not all(0 <= weight < float("inf") for weight in weights)
            or (self.total_tokens or 0) < 0
        ):
            raise ValueError("Weights and the total must be finite and not negative.")
        if self.max_epochs < 1:
            raise ValueError("A source must be allowed at least one epoch.")

    def weights(self, level: str) -> Mapping[str, float]:
        return {
            "domain": self.domain_weights,
            "lang": self.lang_weights,
            "source": self.source_weights,
        }[level]


def compute_leaf_budgets(docs: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """Each ``domain``, ``lang`` and ``source`` that has weight and text, with its ``tokens`` and its ``budget``.

    The budgets add up to the recipe's total exactly, or to all that the corpus can supply if that is less.
    """
    return _compute_budgets(_with_token_counts(docs, recipe), recipe).select(
        "leaf.*", "tokens", "budget"
    )


def mix_sources(docs: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """One row for each time that a document is read, with all its columns and these, which replace any of their name:

    * ``domain``, ``epoch`` (from 0) and ``draw``, which orders a leaf's documents within the epoch;
    * ``n_tokens``, and ``budgeted_tokens``, which is less only for the document in which a leaf's budget ends. Its text
      is left whole.

    A null language or source is a branch of its own. Null, empty and blank texts have no tokens and are never read; a
    very long one counts with all its tokens. A tie in ``draw`` goes to the smaller id, null first, then to the text's
    hash. Repeated rows of a leaf, equal in id and text, are read together, and share the end of a budget equally,
    rounded up. An empty table gives no rows.
    """
    sizes = materialize_as_table(
        _with_token_counts(docs, recipe).select("leaf", "doc", "tokens")
    )
    epochs = materialize_as_table(
        _compute_budgets(sizes, recipe).selectExpr(
            "leaf", "budget DIV tokens AS whole_epochs", "budget % tokens AS rest"
        )
    )
    plan = materialize_as_table(
        epochs.join(_find_partial_epoch_cutoffs(sizes, epochs, recipe), "leaf", "left")
    )
    in_last_epoch = F.coalesce(
        _epoch_sort_key(recipe, "whole_epochs") <= F.col("last_turn"), F.lit(False)
    )
    reads = (
        _with_token_counts(docs.filter(F.col("text").rlike(r"\S")), recipe)
        .join(plan, "leaf")
        .withColumn("times", F.col("whole_epochs") + in_last_epoch.cast("int"))
        .filter("times > 0")
        .withColumn("epoch", F.expr("explode(sequence(0L, times - 1))"))
    )
    is_last = (F.col("epoch") == F.col("whole_epochs")) & (
        _epoch_sort_key(recipe, "epoch") == F.col("last_turn")
    )
    return restore_columns(
        reads,
        domain=F.col("leaf.domain"),
        epoch=F.col("epoch").cast("int"),
        draw=_epoch_sort_key(recipe, "epoch")["draw"],
        n_tokens=F.col("tokens"),
        budgeted_tokens=F.when(is_last, F.col("last_tokens")).otherwise(
            F.col("tokens")
        ),
    )


def _with_token_counts(docs: DataFrame, recipe: MixtureConfig) -> DataFrame:
    domain = _map_with_default("source", recipe.domains, recipe.other_domain).alias(
        "domain"
    )
    tokens = F.zeroifnull(F.regexp_count("text", F.lit(r"\S+"))).cast("long")
    return set_aside(
        docs, leaf=F.struct(domain, "lang", "source"), doc=doc_join_key(), tokens=tokens
    )


def _epoch_sort_key(recipe: MixtureConfig, epoch: str) -> Column:
    """A document's place in the order of one epoch."""
    return F.struct(F.xxhash64(F.lit(recipe.seed), epoch, "doc").alias("draw"), "doc")


def _find_partial_epoch_cutoffs(
    sizes: DataFrame, epochs: DataFrame, recipe: MixtureConfig
) -> DataFrame:
    """For each leaf with a partial epoch, the turn of the document in which it ends and the tokens left for that."""
    queue = sizes.join(epochs.filter("rest > 0"), "leaf").withColumn(
        "turn", _epoch_sort_key(recipe, "whole_epochs")
    )
    for bits in _SLICE_BITS:
        sliced = queue.withColumn("slice", F.shiftright("turn.draw", 64 - bits))
        last_slices = materialize_as_table(
            _find_budget_cutoff(sliced, "slice").select("leaf", "slice", "rest")
        )
        queue = sliced.drop("rest").join(last_slices, ["leaf", "slice"])
    last_turns = _find_budget_cutoff(queue, "turn")
    return last_turns.selectExpr(
        "leaf", "turn AS last_turn", "(rest + n_rows - 1) DIV n_rows AS last_tokens"
    )


def _find_budget_cutoff(queue: DataFrame, step: str) -> DataFrame:
    """Each leaf's value of ``step`` at which ``rest`` tokens are spent, its ``n_rows`` and the ``rest`` left for it."""
    steps = queue.groupBy("leaf", "rest", step).agg(
        F.sum("tokens").alias("tokens"), F.count("*").alias("n_rows")
    )
    so_far = (
        Window.partitionBy("leaf")
        .orderBy(step)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    left = F.col("rest") - F.sum("tokens").over(so_far) + F.col("tokens")
    return steps.withColumn("rest", left).filter("rest > 0 AND rest <= tokens")


def _compute_budgets(sizes: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """``leaf``, ``tokens`` and ``budget``. From here on there is one row per node of the tree, not per document."""
    leaves = materialize_as_table(
        sizes.groupBy("leaf").agg(F.sum("tokens").alias("tokens"))
    )
    total = recipe.total_tokens
    if total is None:
        total = leaves.agg(F.sum("tokens")).first()[0]
    weights = {
        level: _map_with_default(f"leaf.{level}", recipe.weights(level), 1.0).cast(
            "double"
        )
        for level in _LEVELS
    }
    leaves = leaves.filter(F.least("tokens", *weights.values()) > 0)

    def node(depth: int) -> Column:
        return F.slice(
            F.array(*[F.col("leaf")[level].cast("string") for level in _LEVELS]),
            1,
            depth,
        )

    def children(depth: int) -> DataFrame:
        return leaves.groupBy(
            node(depth).alias("parent"), node(depth + 1).alias("node")
        ).agg(
            F.max(weights[_LEVELS[depth]]).alias("weight"),
            (F.sum("tokens") * recipe.max_epochs).alias("supply"),
        )

    budgets = _allocate_child_budgets(
        children(0).withColumn("to_share", F.lit(total).cast("long"))
    )
    for depth in range(1, len(_LEVELS)):
        budgets = _allocate_child_budgets(
            children(depth).join(
                budgets.selectExpr("node AS parent", "budget AS to_share"), "parent"
            )
        )
    return leaves.withColumn("node", node(len(_LEVELS))).join(budgets, "node")


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Water-filling: children run out in order of supply per weight, and the others share the rest by weight."""
    siblings = Window.partitionBy("parent")
    in_order = siblings.orderBy(F.col("supply") / F.col("weight"), "node")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    budget_left = F.col("to_share") - F.sum("supply").over(so_far) + F.col("supply")
    weight_left = (
        F.sum("weight").over(siblings) - F.sum("weight").over(so_far) + F.col("weight")
    )
    marked = children.withColumn(
        "runs_out", F.col("supply") * weight_left <= budget_left * F.col("weight")
    )

    rest = F.col("to_share") - F.sum(F.expr("if(runs_out, supply, 0)")).over(siblings)
    weighed = marked.withColumn(
        "weight_so_far", F.sum(F.expr("if(runs_out, 0, weight)")).over(so_far)
    )
    # Rounding the running total, not each share, keeps the sum exact.
    given = F.round(
        rest * F.try_divide("weight_so_far", F.max("weight_so_far").over(siblings))
    ).cast("long")
    share = F.col("given") - F.lag("given", 1, 0).over(in_order)
    budget = F.when(F.col("runs_out"), F.col("supply")).otherwise(
        F.least(share, "supply")
    )
    return weighed.withColumn("given", given).select("node", budget.alias("budget"))


def _map_with_default(
    column: str, values: Mapping[str, object], default: object
) -> Column:
    if not values:
        return F.lit(default)
    table = F.create_map(*[F.lit(item) for pair in values.items() for item in pair])
    return F.coalesce(
        F.try_element_at(table, F.col(column).cast("string")), F.lit(default)
    )
