"""Skew-resistant joins for hot keys and wide ranges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CELL_BITS = (0, 4, 8, 12, 16)


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    Adaptive query execution broadcasts the table if it is small, and otherwise splits the skewed partitions of
    ``rows``. Two things can silently prevent that split:

    * A table just aggregated on the join key needs no shuffle, so it is rebalanced to discard its partitioning.
    * A downstream step on the same key would need an extra shuffle. The session must allow this by enabling
      ``spark.sql.adaptive.forceOptimizeSkewedJoin``, as ``create_session_builder`` does.
    """
    return rows.join(table.hint("rebalance"), list(on), how)


def range_join(
    ranges: DataFrame,
    low: str,
    high: str,
    points: DataFrame,
    point: str,
    *extra_cols: str,
) -> DataFrame:
    """Join each row of ``ranges`` to the distinct ``point`` values between its ``low`` and ``high``, inclusive.

    If ``extra_cols`` is given, a point matches once for each distinct combination of its values in those columns.

    Points must be non-negative integers. This is implemented as an equi-join on bins: each point is assigned to one
    bin at each of five bin sizes, and each range uses the size at which it spans only a few bins. A bin holds at most
    65,536 points, and only a range's first and last bins can contain non-matching points.
    """
    max_point = points.agg(F.max(point)).scalar()
    clipped = ranges.filter(F.col(low) <= F.col(high)).withColumns(
        {
            "_low": F.greatest(low, F.lit(0)),
            "_high": F.least(high, F.coalesce(max_point, F.lit(-1))),
        }
    )
    width = F.col("_high") - F.col("_low")
    bin_bits = F.greatest(*[F.when(width >= 2**bits - 1, bits) for bits in _CELL_BITS])
    range_bins = (
        clipped.filter("_low <= _high")
        .withColumn("_bits", bin_bits)
        .withColumn(
            "_cell",
            F.expr(
                "explode(sequence(shiftright(_low, _bits), shiftright(_high, _bits)))"
            ),
        )
    )
    point_bins = (
        points.select(point, *extra_cols)
        .distinct()
        .withColumn("_bits", F.explode(F.lit(list(_CELL_BITS))))
        .withColumn("_cell", F.expr(f"shiftright(bigint({point}), _bits)"))
    )
    pairs = range_bins.join(point_bins, ["_bits", "_cell"]).filter(
        F.col(point).between(F.col(low), F.col(high))
    )
    return pairs.select(*ranges.columns, point, *extra_cols)
