"""Queries that extract Spark driver signals, diagnose failures and evaluate the triage rules."""

from pyspark.sql import DataFrame, SparkSession

from logtriage.analytics import rule_quality
from logtriage.distributed.checkpoints import new_work_dir
from logtriage.formats import RELAXED, STRICT, Conventions
from logtriage.jobs.incremental import StoredDiagnoses
from logtriage.keys import ATTEMPT_KEY, FIRST_APP_ID, LAST_APP_ID
from logtriage.operators import diagnosis, rules, signals
from logtriage.operators.containers import split_dumps_into_records
from logtriage.operators.events import filter_by_app_range
from logtriage.plans.inputs import Inputs


def get_driver_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Spark driver's final exception, application name and diagnostic markers."""
    return signals.driver_signals(Inputs(spark, data_dir).sections)


def get_final_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exception that each attempt's ApplicationMaster reported as the failure reason."""
    return _get_driver_signal(spark, data_dir, "am_exception")


def get_application_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the application name for each attempt."""
    return _get_driver_signal(spark, data_dir, "app_name")


def get_result_getter_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the attempts in which a Spark driver thread died while fetching task results."""
    return _get_driver_signal(spark, data_dir, "getter_error")


def get_oversized_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the attempts whose task results were too large for the Spark driver."""
    return _get_driver_signal(spark, data_dir, "result_too_large")


def get_failed_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attempt's first failed stage, with its call-site line and blamed container."""
    return signals.failed_stages(Inputs(spark, data_dir).sections)


def get_blamed_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blamed container number for each attempt whose first failed stage references a container."""
    return (
        get_failed_stages(spark, data_dir)
        .filter("executor_no IS NOT NULL")
        .select(*ATTEMPT_KEY, "executor_no")
    )


def attempt_diagnoses(
    spark: SparkSession,
    data_dir: str,
    first_app: int = FIRST_APP_ID,
    last_app: int = LAST_APP_ID,
) -> DataFrame:
    """Return the error category, exception, stage and user code line for each unsuccessful attempt."""
    return diagnosis.diagnose_attempts(
        filter_by_app_range(Inputs(spark, data_dir).sections, first_app, last_app)
    )


def get_diagnoses_with_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each diagnosis with the Spark driver signals it was derived from."""
    signal_cols = [
        "am_exception",
        "app_name",
        "getter_error",
        "result_too_large",
        "executor_no",
    ]
    return Inputs(spark, data_dir).verdicts_with_evidence.select(
        *diagnosis.DIAGNOSIS_COLUMNS, *signal_cols
    )


def get_missing_class_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempts that failed to load a class."""
    return diagnosis.filter_by_rules(
        attempt_diagnoses(spark, data_dir), rules.MISSING_CLASS_RULES
    )


def get_result_fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempts whose Spark driver failed while fetching task results."""
    return diagnosis.filter_by_rules(
        attempt_diagnoses(spark, data_dir), rules.RESULT_FETCH_RULES
    )


def get_startup_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempts that failed on invalid configuration before logging an application name."""
    return diagnosis.filter_by_rules(
        attempt_diagnoses(spark, data_dir), rules.STARTUP_RULES
    )


def get_launch_and_fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attempts that failed on a missing class, on a bad setting or while fetching task results."""
    return diagnosis.filter_by_rules(
        attempt_diagnoses(spark, data_dir), rules.LAUNCH_AND_FETCH_RULES
    )


def get_driver_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempts that failed in the Spark driver before any stage failed."""
    return diagnosis.filter_by_rules(
        attempt_diagnoses(spark, data_dir), rules.DRIVER_RULES
    )


def get_stage_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempts whose failed stage does not reference a container."""
    return diagnosis.filter_by_rules(
        attempt_diagnoses(spark, data_dir), rules.STAGE_RULES
    )


def get_executor_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempts whose failure was traced to the blamed executor's log."""
    return Inputs(spark, data_dir).blamed.select(
        *ATTEMPT_KEY, "executor_no", *diagnosis.VERDICT_COLUMNS
    )


def merge_dumps_into_diagnoses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the diagnoses, merge in manually fetched log dumps and return the changes per attempt."""
    inputs = Inputs(spark, data_dir)
    store = StoredDiagnoses(spark, output_dir or new_work_dir(spark, "diagnoses"))
    store.apply_load(1, inputs.records)
    store.apply_load(2, split_dumps_into_records(inputs.dumps))
    return store.changes(2)


def rule_change_impact(
    spark: SparkSession, data_dir: str, conventions: Conventions = RELAXED
) -> DataFrame:
    """Return the diagnoses that would change under different patterns for program names and user frames."""
    return rule_quality.rule_change_impact(
        Inputs(spark, data_dir).sections, STRICT, conventions
    )


def superseded_stage_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempts whose diagnosis may be based on a recovered stage failure, with their last failed stage."""
    return rule_quality.superseded_stage_failures(Inputs(spark, data_dir).sections)


def rule_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each rule's agreement with the manual labels."""
    inputs = Inputs(spark, data_dir)
    return rule_quality.rule_label_agreement(inputs.diagnoses, inputs.labels)


def review_sample(spark: SparkSession, data_dir: str, per_rule: int = 10) -> DataFrame:
    """Return a deterministic sample of each rule's unlabeled diagnoses for manual review."""
    inputs = Inputs(spark, data_dir)
    return rule_quality.review_sample(inputs.diagnoses, inputs.labels, per_rule)


def _get_driver_signal(
    spark: SparkSession, data_dir: str, signal_name: str
) -> DataFrame:
    return signals.driver_signals(Inputs(spark, data_dir).sections, signal_name).drop(
        "driver_no"
    )
