"""Find combinations of factors with a higher failure rate than any of their proper subsets."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize
from logtriage.keys import ATTEMPT_KEY
from logtriage.operators.history import finished

FACTOR_COLUMNS = ["user_name", "queue", "app_name", "executor_mb", "host"]

# A subset of factors is encoded as a bitmask with one bit per factor, in FACTOR_COLUMNS order.
_HOST_BIT = 1 << FACTOR_COLUMNS.index("host")


def failure_factors(
    history: DataFrame,
    spans: DataFrame,
    programs: DataFrame,
    min_failures: int,
    min_share: Fraction,
    min_lift: Fraction,
) -> DataFrame:
    """Return combinations whose failure rate is at least ``min_lift`` times the overall rate and every proper subset's.

    A combination needs at least ``min_failures`` failed attempts and ``min_share`` of all failures. Its subsets then
    meet the same minimum support, so only frequent combinations are compared. Factors outside a combination are null.
    """
    counts = materialize(
        _count_combinations(history, spans, programs).filter(
            F.col("failures") >= min_failures
        )
    )
    total_failures = counts.agg(F.max("failures")).scalar()
    frequent = counts.filter(
        _to_decimal("failures") * min_share.denominator
        >= _to_decimal(total_failures) * min_share.numerator
    )
    subsets = (
        frequent.withColumn("part_bits", F.explode(F.sequence(F.lit(0), "bits")))
        .filter("part_bits & bits = part_bits AND part_bits < bits")
        .withColumn("part", _mask_factors("traits", "part_bits"))
        .join(
            frequent.selectExpr(
                "traits AS part",
                "attempts AS part_attempts",
                "failures AS part_failures",
            ),
            "part",
        )
    )
    meets_min_lift = (
        _to_decimal("failures") * F.col("part_attempts") * min_lift.denominator
        >= _to_decimal("part_failures") * F.col("attempts") * min_lift.numerator
    )
    return (
        subsets.groupBy("traits", "attempts", "failures")
        .agg(
            F.bool_and(meets_min_lift).alias("stands_out"),
            F.expr("min_by(part_failures / part_attempts, part_bits) AS overall"),
        )
        .filter("stands_out")
        .withColumn("failure_rate", F.expr("failures / attempts"))
        .selectExpr(
            "traits.*",
            "attempts",
            "failures",
            "failure_rate",
            "try_divide(failure_rate, overall) AS lift",
        )
    )


def _count_combinations(
    history: DataFrame, spans: DataFrame, programs: DataFrame
) -> DataFrame:
    """Count ``attempts`` and ``failures`` for every observed factor combination, including the empty one."""
    max_executor_mb = F.expr(
        "max(memory_mb) FILTER (WHERE container_no > 1) AS executor_mb"
    )
    hosts = materialize(spans.groupBy(*ATTEMPT_KEY, "host").agg(max_executor_mb))
    attempts = materialize(
        finished(history)
        .join(programs.select(*ATTEMPT_KEY, "app_name"), ATTEMPT_KEY, "left")
        .join(
            hosts.groupBy(*ATTEMPT_KEY).agg(F.max("executor_mb").alias("executor_mb")),
            ATTEMPT_KEY,
            "left",
        )
    )
    # Count each attempt once in combinations without a host, and once per host in combinations that include one.
    attempt_hosts = attempts.unionByName(
        hosts.drop("executor_mb").join(attempts, ATTEMPT_KEY), allowMissingColumns=True
    )
    profiles = attempt_hosts.groupBy(F.struct(*FACTOR_COLUMNS).alias("profile")).agg(
        F.count("*").alias("attempts"),
        F.expr("count_if(status = 'failed') AS failures"),
    )
    non_null_mask = " + ".join(
        f"if(profile.{name} IS NULL, 0, {1 << bit})"
        for bit, name in enumerate(FACTOR_COLUMNS)
    )
    return (
        profiles.withColumn("known", F.expr(non_null_mask))
        .withColumn("bits", F.expr(f"explode(sequence(known & {_HOST_BIT}, known))"))
        .filter("bits & known = bits")
        .groupBy("bits", _mask_factors("profile", "bits").alias("traits"))
        .agg(F.sum("attempts").alias("attempts"), F.sum("failures").alias("failures"))
    )


def _mask_factors(struct_col: str, mask_col: str) -> Column:
    fields = [
        f"if(getbit({mask_col}, {bit}) = 1, {struct_col}.{name}, NULL) AS {name}"
        for bit, name in enumerate(FACTOR_COLUMNS)
    ]
    return F.struct(*map(F.expr, fields))


def _to_decimal(count: Column | str) -> Column:
    """Cast a count to decimal so it can be multiplied by another without overflow or rounding."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(38, 0)")
