"""Audit what each filter in a cleaning pipeline removes under every possible filter order.

Each document's failed filters are encoded as a bitmask, and documents with the same mask have the same outcome in
every order. The corpus is therefore scanned once and aggregated into *cells*, one per part and mask. Each cell is then
folded over a literal array of all orders, producing one weighted struct per order and step. The audit for a part is the
elementwise sum of its cells' arrays. With five filters that is at most 32 arrays of 600 structs, regardless of the
part's size.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize_as_table

MAX_FILTERS = 6

_WORD = r"[^\x20\x09-\x0D]++"


def evaluate_filters(
    docs: DataFrame, filters: Mapping[str, str], dedup_filter_name: str, part: Column
) -> DataFrame:
    """Return ``doc_id``, ``part`` and a ``fails`` struct with one boolean per filter for every input row.

    ``filters`` maps names to SQL failure predicates over ``text`` and its ``words`` array; a null result passes.
    An additional filter, named by ``dedup_filter_name``, fails any text that also appears under a smaller ``doc_id``
    in any part. Texts are compared by SHA-256 digest to avoid shuffling them.

    A null text or part is treated as empty, and long texts are not truncated. Rows tied for a text's smallest id all
    pass the deduplication filter, as do rows with a null id. Duplicate rows are preserved, empty input returns no
    rows, and other columns are ignored regardless of their names.
    """
    texts = docs.select(
        "doc_id",
        F.nvl(part.cast("string"), F.lit("")).alias("part"),
        F.expr("nvl(text, '') AS text"),
    )
    fails = F.struct(
        *[
            F.expr(f"({condition}) IS TRUE").alias(name)
            for name, condition in filters.items()
        ]
    )
    evaluated = materialize_as_table(
        texts.withColumn("words", F.regexp_extract_all("text", F.lit(_WORD), 0)).select(
            "doc_id",
            "part",
            fails.alias("fails"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
        )
    )
    # Include the id in the join key so that heavily duplicated texts do not cause skew.
    first_occurrences = evaluated.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.lit(True).alias("is_first")
    )
    is_duplicate = F.expr("doc_id IS NOT NULL AND is_first IS NULL").alias(
        dedup_filter_name
    )
    joined = evaluated.join(first_occurrences, ["digest", "doc_id"], "left")
    return joined.select(
        "doc_id", "part", F.struct("fails.*", is_duplicate).alias("fails")
    )


def audit_filter_orders(
    outcomes: DataFrame, losses: Mapping[str, Column] | None = None, separator: str = ""
) -> DataFrame:
    """Aggregate the output of ``evaluate_filters`` to one row per ``part``, ``filter_order`` and 1-based ``step``.

    Each order is labelled with its filter names joined by ``separator``. Metrics are document counts, zeros included:

    * ``kept`` remain after the step, and ``removed`` are dropped by it;
    * ``redundant`` fail the step's filter but were already removed, and ``unique_fails`` fail only that filter;
    * each name in ``losses`` counts the removed documents that satisfy its condition;
    * ``shapley`` sums the filter's removals over all orders. Divide by the number of orders to get its Shapley value.
    """
    names, losses = outcomes.schema["fails"].dataType.names, losses or {}
    if len(names) > MAX_FILTERS:
        raise ValueError(
            f"{len(names)} filters have too many orders to list; give at most {MAX_FILTERS}."
        )
    mask = sum(
        F.col("fails")[name].cast("int") * (1 << i) for i, name in enumerate(names)
    )
    weights = [
        F.count_if(condition).alias(f"weight_{i}")
        for i, condition in enumerate(losses.values())
    ]
    cells = outcomes.groupBy("part", mask.alias("mask")).agg(
        F.count("*").alias("documents"), *weights
    )

    metrics = _step_counts(len(losses))
    orders = list(permutations(range(len(names))))
    cell_steps = cells.select(
        "part", _accumulate_step_counts(orders, metrics).alias("steps")
    )
    totals = (
        cell_steps.groupBy("part")
        .agg(F.collect_list("steps").alias("cells"))
        .select("part", _sum_elementwise(metrics))
    )
    shapley_sql = "aggregate(steps, 0L, (total, s) -> total + if(s.filter_no = filter_no, s.removed, 0))"
    with_shapley = totals.withColumn(
        "credit",
        F.expr(f"transform(sequence(0, {len(names) - 1}), filter_no -> {shapley_sql})"),
    )

    order_names = F.lit([separator.join(names[i] for i in order) for order in orders])
    output_names = [*list(metrics)[: len(metrics) - len(losses)], *losses]
    return with_shapley.select(
        "part", "credit", F.posexplode_outer("steps").alias("place", "counts")
    ).select(
        "part",
        F.get(order_names, F.expr(f"int(place DIV {len(names)})")).alias(
            "filter_order"
        ),
        (F.col("place") % len(names) + 1).alias("step"),
        *[
            F.col("counts")[metric].alias(name)
            for metric, name in zip(metrics, output_names)
        ],
        F.expr("credit[counts.filter_no] AS shapley"),
    )


def _step_counts(num_losses: int) -> dict[str, str]:
    """Build SQL for a cell's counts at one step, using its ``mask``, the ``filter_no`` and accumulator ``state``."""
    fails = "getbit(mask, filter_no) = 1"
    return {
        "kept": f"if(state.alive AND NOT {fails}, documents, 0)",
        "removed": f"if(state.alive AND {fails}, documents, 0)",
        "redundant": f"if(NOT state.alive AND {fails}, documents, 0)",
        "unique_fails": "if(mask = shiftleft(1, filter_no), documents, 0)",
        **{
            f"lost_{i}": f"if(state.alive AND {fails}, weight_{i}, 0)"
            for i in range(num_losses)
        },
    }


def _accumulate_step_counts(
    orders: Sequence[Sequence[int]], metrics: Mapping[str, str]
) -> Column:
    """Compute a cell's counts at every step of every order as one flat array."""
    order_array = ", ".join(f"array({', '.join(map(str, order))})" for order in orders)
    step_schema = ", ".join(f"{name}: bigint" for name in metrics)
    step_fields = ", ".join(f"{expr} AS {name}" for name, expr in metrics.items())
    return F.expr(f"""flatten(transform(array({order_array}), filter_order -> aggregate(
            filter_order,
            struct(TRUE AS alive, CAST(array() AS array<struct<filter_no: int, {step_schema}>>) AS steps),
            (state, filter_no) -> struct(
                state.alive AND getbit(mask, filter_no) = 0 AS alive,
                concat(state.steps, array(struct(filter_no AS filter_no, {step_fields}))) AS steps),
            state -> state.steps)))""")


def _sum_elementwise(metrics: Mapping[str, str]) -> Column:
    """Sum the arrays in ``cells`` elementwise."""
    sum_fields = ", ".join(f"a.{name} + nvl(b.{name}, 0) AS {name}" for name in metrics)
    merge_sql = f"zip_with(cell, total, (a, b) -> struct(a.filter_no AS filter_no, {sum_fields}))"
    return F.expr(
        f"aggregate(cells, slice(cells[0], 1, 0), (total, cell) -> {merge_sql}) AS steps"
    )
