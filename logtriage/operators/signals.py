"""Extract outcome signals from each attempt's Spark driver log. All operators take container sections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtriage.formats import STRICT, Conventions
from logtriage.functions import signals
from logtriage.keys import ATTEMPT_KEY
from logtriage.operators.containers import read_driver_logs


def signal_columns(*names: str, conventions: Conventions = STRICT) -> list[Column]:
    """Return expressions that extract the named signals (all five by default) from ``log_text``."""
    extractors = {
        "succeeded": signals.succeeded,
        "getter_error": signals.getter_error,
        "result_too_large": signals.result_too_large,
        "am_exception": signals.final_exception,
        "app_name": lambda log_col: signals.application_name(log_col, conventions),
    }
    return [extractors[name]("log_text").alias(name) for name in names or extractors]


def driver_signals(
    sections: DataFrame, *names: str, conventions: Conventions = STRICT
) -> DataFrame:
    """Return one row per attempt with ``driver_no`` and the named signals (all five by default)."""
    return read_driver_logs(sections, *signal_columns(*names, conventions=conventions))


def unsuccessful_drivers(sections: DataFrame) -> DataFrame:
    """Return the full text of driver logs that do not report success, including those with no final status."""
    unsuccessful_text = F.when(~signals.succeeded("log_text"), F.col("log_text"))
    return read_driver_logs(sections, unsuccessful_text.alias("log_text")).filter(
        "log_text IS NOT NULL"
    )


def failed_stages(sections: DataFrame) -> DataFrame:
    """Return each attempt's first failed stage, even if it later recovered, and the container its message cites."""
    drivers = read_driver_logs(
        sections, signals.failed_stage("log_text").alias("failed_stage")
    )
    stages = drivers.filter("failed_stage IS NOT NULL").select(
        *ATTEMPT_KEY, "failed_stage.*"
    )
    return stages.withColumn("executor_no", signals.blamed_container("stage_message"))
