"""Failure rates, totals and rankings.

``history`` comes from ``operators.history.attempt_history``, ``diagnoses`` from ``operators.diagnosis.diagnose_attempts``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize
from logtriage.distributed.ordered import top_rows
from logtriage.distributed.totals import weighted_mode, with_share
from logtriage.formats import MISSING_NUMBER
from logtriage.keys import APPLICATION_KEY, ATTEMPT_KEY
from logtriage.operators.history import UNDIAGNOSED, failed, finished, with_category

_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def user_failure_rates(history: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Return each user's failure rate and most frequent failure category."""
    attempts = finished(history).filter("user_name IS NOT NULL")
    user_counts = attempts.groupBy("user_name").agg(
        _count_applications(),
        F.count("*").alias("attempts"),
        F.expr("count_if(status = 'failed') AS failures"),
    )
    top_categories = (
        failed(attempts)
        .join(diagnoses, ATTEMPT_KEY)
        .groupBy("user_name", "category")
        .count()
        .groupBy("user_name")
        .agg(weighted_mode("category", "count").alias("top_category"))
    )
    return user_counts.withColumn("failure_rate", F.expr("failures / attempts")).join(
        top_categories, "user_name", "left"
    )


def failure_rollup(history: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Roll up failure counts and durations by queue, user and category. ``depth`` is the number of grouping columns."""
    dimensions = ["queue", "user_name", "category"]
    return (
        with_category(failed(history), diagnoses)
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count("*").alias("failures"),
            _count_applications(),
            F.coalesce(F.sum("duration_ms"), F.lit(0)).alias("failed_ms"),
        )
        .filter("failures > 0")
        .select("depth", *dimensions, "failures", "applications", "failed_ms")
    )


def top_exceptions(diagnoses: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most frequent exceptions per category, with their share of the category's attempts."""
    counts = diagnoses.groupBy("category", "exception").agg(
        F.count("*").alias("attempts"), _count_applications()
    )
    shares = with_share(materialize(counts), ["category"], "attempts", "category_share")
    ranked = top_rows(
        shares, ["category"], [F.desc("attempts"), "exception"], top_n, "rank_no"
    )
    return ranked.select(
        "category", "rank_no", "exception", "attempts", "applications", "category_share"
    )


def failing_code_lines(diagnoses: DataFrame) -> DataFrame:
    """Count failures per program and source line. ``diagnoses`` must include ``app_name`` as well as the verdict."""
    with_source_line = materialize(
        diagnoses.filter(
            F.col("app_name").isNotNull() & (F.col("source_line") != MISSING_NUMBER)
        ).select(*APPLICATION_KEY, "app_name", "source_line", "exception")
    )
    location_key = ["app_name", "source_line"]
    counts = with_source_line.groupBy(*location_key).agg(
        F.count("*").alias("attempts"), _count_applications()
    )
    exceptions = (
        with_source_line.groupBy(*location_key, "exception")
        .count()
        .groupBy(*location_key)
        .agg(weighted_mode("exception", "count").alias("top_exception"))
    )
    shares = with_share(counts, ["app_name"], "attempts", "program_share")
    return shares.join(exceptions, location_key).select(
        *location_key, "attempts", "applications", "top_exception", "program_share"
    )


def retry_outcomes(history: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Count, per category, how often the next attempt succeeds and how often it fails with the same diagnosis."""
    faults = diagnoses.select(
        *ATTEMPT_KEY, F.struct("category", "exception", "source_line").alias("fault")
    )
    attempts = materialize(
        finished(history)
        .select(*ATTEMPT_KEY, "status")
        .join(faults, ATTEMPT_KEY, "left")
    )
    retries = attempts.selectExpr(
        *APPLICATION_KEY,
        "attempt - 1 AS attempt",
        "status AS retry_status",
        "fault AS retry_fault",
    )
    return (
        failed(attempts)
        .join(retries, ATTEMPT_KEY, "left")
        .groupBy(F.coalesce("fault.category", F.lit(UNDIAGNOSED)).alias("category"))
        .agg(
            F.count("*").alias("failures"),
            F.count("retry_status").alias("retried"),
            F.expr("count_if(retry_status = 'succeeded') AS recovered"),
            F.expr(
                "count_if(retry_status = 'failed' AND retry_fault = fault) AS failed_alike"
            ),
        )
        .withColumn("recovery_rate", F.try_divide("recovered", "retried"))
    )


def exit_code_categories(exits: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Return the category distribution of diagnosed attempts for each exit code.

    The exit code is the only signal when an attempt's logs are missing. Each window partition has at most nine rows.
    """
    return (
        exits.distinct()
        .join(diagnoses, ATTEMPT_KEY)
        .groupBy("exit_code", "category")
        .agg(F.count("*").alias("attempts"))
        .withColumn(
            "code_share",
            F.expr("attempts / sum(attempts) OVER (PARTITION BY exit_code)"),
        )
    )


def compute_time_to_failure(
    history: DataFrame, diagnoses: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Return approximate time-to-failure percentiles per category. Relative rank error is at most ``1 / accuracy``."""
    failures = with_category(
        failed(history).filter("duration_ms IS NOT NULL"), diagnoses
    )
    quantiles = F.percentile_approx("duration_ms", list(_QUANTILES.values()), accuracy)
    return failures.groupBy("category").agg(
        F.count("*").alias("attempts"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )


def _count_applications() -> Column:
    return F.count_distinct(*APPLICATION_KEY).alias("applications")
