"""Running aggregates over groups of any size.

A window function processes a whole group in one task. Here, rows are range-partitioned by the grouping and ordering
columns, which splits large groups across partitions. Each partition is aggregated independently and then combined
with the aggregates from the group's preceding partitions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize


def running(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a per-group running aggregate column for each entry in ``sums`` and ``maxima``, including the current row.

    Grouping columns and summed values must not be null. Rows with the same grouping and ordering values stay in one
    partition, so ``order_cols`` should be close to unique.
    """
    sums, maxima = sums or {}, maxima or {}
    aggs = {name: (F.sum, value) for name, value in sums.items()}
    aggs |= {name: (F.max, value) for name, value in maxima.items()}
    keys = ["_slice", *group_cols]
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_slice", F.spark_partition_id()
        )
    )

    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partials = partitioned.withColumns(
        {name: agg_fn(value).over(window) for name, (agg_fn, value) in aggs.items()}
    )
    # Only a partition's first group can start in an earlier partition, so the broadcast has fewer rows than partitions.
    return partials.join(
        F.broadcast(_compute_prefix_aggregates(partitioned, group_cols, aggs)),
        keys,
        "left",
    ).select(
        *df.columns,
        *[
            (F.col(name) + F.coalesce(f"_{name}_before", F.lit(0))).alias(name)
            for name in sums
        ],
        *[F.greatest(name, f"_{name}_before").alias(name) for name in maxima],
    )


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a one-based row number within each group."""
    return running(df, group_cols, order_cols, sums={output_col: F.lit(1)})


def top_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group with their row numbers. Each task applies the limit before the shuffle."""
    ranked = df.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
    )
    return ranked.filter(F.col(output_col) <= n)


def _compute_prefix_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    aggs: Mapping[str, tuple[Callable, Column]],
) -> DataFrame:
    """For each partition that continues a group, compute the aggregates over that group's preceding partitions."""
    totals = df.groupBy("_slice", *group_cols).agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items()]
    )
    # The window holds only one row per partition. If ungrouped, use a constant key to avoid Spark's warning about
    # moving all data to a single partition.
    group_window = (
        Window.partitionBy(*group_cols)
        if group_cols
        else Window.partitionBy(F.col("_slice") >= 0)
    )
    window = group_window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    prefix_aggs = [
        agg_fn(name).over(window).alias(f"_{name}_before")
        for name, (agg_fn, _) in aggs.items()
    ]
    return totals.select(
        "_slice", *group_cols, F.count("*").over(window).alias("_earlier"), *prefix_aggs
    ).filter("_earlier > 0")
