"""Queries for attempt failure rates by day, hour, user, queue, exception, program and retry."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from logtriage.analytics import factors, precursors, rates, trends
from logtriage.functions.times import SECOND_MS
from logtriage.operators.events import attempt_exit_codes
from logtriage.operators.history import job_runs
from logtriage.operators.signals import driver_signals
from logtriage.plans.inputs import ClusterInputs, Inputs


def daily_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per day and category, with their share of all ended attempts and a rolling seven-day total."""
    return trends.daily_failure_trend(
        *Inputs(spark, data_dir).both("history", "diagnoses")
    )


def failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the hours in which an exception's failure count spikes relative to the preceding day."""
    return trends.failure_spikes(*Inputs(spark, data_dir).both("history", "diagnoses"))


def failure_factors(
    spark: SparkSession,
    data_dir: str,
    min_failures: int = 5,
    min_share: str = "0.001",
    min_lift: str = "1.25",
) -> DataFrame:
    """Find combinations of user, queue, program, executor size and host that fail more often than their subsets."""
    inputs = ClusterInputs(spark, data_dir)
    thresholds = min_failures, Fraction(str(min_share)), Fraction(str(min_lift))
    app_names = driver_signals(inputs.sections, "app_name")
    return factors.failure_factors(inputs.history, inputs.spans, app_names, *thresholds)


def failure_precursors(
    spark: SparkSession,
    data_dir: str,
    min_lead_seconds: int = 60,
    min_failures: int = 3,
    min_share: str = "0.01",
) -> DataFrame:
    """Find the sequences of warnings and errors that precede failures, with their reliability and lead time."""
    inputs = Inputs(spark, data_dir)
    thresholds = (min_lead_seconds * SECOND_MS, min_failures, Fraction(str(min_share)))
    return precursors.failure_precursors(inputs.history, inputs.sections, *thresholds)


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recurring job's streaks of consecutive failures, with the time to recovery."""
    inputs = Inputs(spark, data_dir)
    return trends.failure_streaks(
        job_runs(inputs.history, driver_signals(inputs.sections, "app_name"))
    )


def user_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's failure rate and most frequent error category."""
    return rates.user_failure_rates(
        *Inputs(spark, data_dir).both("history", "diagnoses")
    )


def failure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up failure counts and lost time by queue, user and category, with subtotals."""
    return rates.failure_rollup(*Inputs(spark, data_dir).both("history", "diagnoses"))


def top_exceptions(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the most frequent exceptions in each error category."""
    return rates.top_exceptions(Inputs(spark, data_dir).diagnoses, count)


def failing_code_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each program's failing code lines, with their failure counts and exceptions."""
    return rates.failing_code_lines(Inputs(spark, data_dir).verdicts_with_evidence)


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per error category, whether the automatic retry succeeds or fails the same way."""
    return rates.retry_outcomes(*Inputs(spark, data_dir).both("history", "diagnoses"))


def exit_code_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each exit code by error category, to infer the likely category of failures with no logs."""
    inputs = Inputs(spark, data_dir)
    return rates.exit_code_categories(
        attempt_exit_codes(inputs.lines), inputs.diagnoses
    )


def estimate_time_to_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of time to failure for each error category."""
    return rates.compute_time_to_failure(
        *Inputs(spark, data_dir).both("history", "diagnoses")
    )
