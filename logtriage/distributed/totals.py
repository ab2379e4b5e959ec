"""Global and per-group aggregates that can be added to rows without moving those rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.joins import lookup


def global_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery for use in any expression."""
    return df.agg(agg_expr).scalar()


def with_share(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's ``value_col`` as a fraction of its group's total. ``df`` is read twice."""
    totals = df.groupBy(*group_cols).agg(F.sum(value_col).alias("_total"))
    return (
        lookup(df, totals, group_cols)
        .withColumn(output_col, F.col(value_col) / F.col("_total"))
        .drop("_total")
    )


def weighted_mode(value_col: str, count_col: str) -> Column:
    """Return an aggregate that selects the non-null value with the highest count, choosing the smallest on ties."""
    return F.expr(
        f"min_by({value_col}, struct(-{count_col}, {value_col})) FILTER (WHERE {value_col} IS NOT NULL)"
    )
