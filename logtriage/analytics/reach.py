"""Approximate distinct applications per exception, using daily HyperLogLog sketches that merge over any date range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtriage.keys import APPLICATION_KEY
from logtriage.operators.traces import exceptions_in_sections

ALL_DAYS = "all"

# 2**14 registers: at most 16 KB per sketch and a standard error below one percent.
_REGISTER_BITS = 14


def build_daily_sketches(sections: DataFrame) -> DataFrame:
    """Build one ``sketch`` of applications per ``error_type`` and ``day``. ``sections`` must include ``arrived_at``."""
    return (
        exceptions_in_sections(sections, [*APPLICATION_KEY, "arrived_at"])
        .groupBy(
            "error_type", F.col("arrived_at").cast("date").cast("string").alias("day")
        )
        .agg(
            F.hll_sketch_agg(F.xxhash64(*APPLICATION_KEY), _REGISTER_BITS).alias(
                "sketch"
            )
        )
    )


def affected_applications(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct ``applications`` per exception and ``period``: each day, and all days combined."""
    return (
        sketches.withColumn("period", F.explode(F.array("day", F.lit(ALL_DAYS))))
        .groupBy("error_type", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("applications"))
    )
