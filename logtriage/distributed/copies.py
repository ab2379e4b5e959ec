"""Helpers that represent duplicate rows as a single row with a count.

Duplicate log lines produce duplicate report rows. Collapsing duplicates before the first shuffle and expanding them
after the last join gives the same result, however many times a line was delivered.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COPIES_PER_CHUNK = 10_000


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def join_counted(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames of counted rows, multiplying their ``copies``."""
    joined = left.join(right.withColumnRenamed("copies", "_right_copies"), list(on))
    return joined.withColumn("copies", F.col("copies") * F.col("_right_copies")).drop(
        "_right_copies"
    )


def explode_with_copy_no(
    counts_df: DataFrame, order_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into ``copies`` rows with a zero-based ``copy_no``, splitting large counts across tasks.

    If ``order_cols`` is given, the same shuffle also sorts the result by those columns and then by ``copy_no``.
    """
    chunks = counts_df.withColumn(
        "_first", F.expr(f"explode(sequence(0, copies - 1, {_COPIES_PER_CHUNK}))")
    )
    copy_no = F.expr(
        f"explode(sequence(_first, least(_first + {_COPIES_PER_CHUNK}, copies) - 1))"
    )
    shuffled = (
        chunks.orderBy(*order_cols, "_first")
        if order_cols
        else chunks.hint("rebalance")
    )
    return shuffled.withColumn("copy_no", copy_no).drop("_first", "copies")


def expand_duplicates(counts_df: DataFrame) -> DataFrame:
    """Restore the duplicate rows collapsed by ``count_duplicates``."""
    return explode_with_copy_no(counts_df).drop("copy_no")
