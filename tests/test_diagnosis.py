"""Tests for the sixteen diagnosis rules. All cases share one run, each with its own application ID."""

import pytest

from logtriage.formats import RELAXED
from logtriage.operators.containers import parse_container_sections
from logtriage.operators.diagnosis import diagnose_attempts
from tests.logs import (
    CLASS_NOT_FOUND,
    CLOSURE_FRAME,
    SPARK_CONTEXT_ERROR,
    EXECUTOR_ERROR,
    RESULT_GETTER_ERROR,
    ILLEGAL_ARGUMENT,
    INVALID_INPUT,
    JDK_FRAME,
    MAIN_FRAME,
    APP_MASTER_ERROR,
    OUT_OF_MEMORY,
    SCALA_FRAME,
    SPARK_EXCEPTION,
    SPARK_FRAME,
    MAX_RESULT_SIZE_MESSAGE,
    Attempt,
    entry,
    failure,
    app_name_entry,
    stage_failure_entry,
    success,
    make_stack_trace,
)
from tests.support import collect_sorted_rows, create_text_df

DECOY_TRACE = make_stack_trace(
    EXECUTOR_ERROR, "never.Reported", SCALA_FRAME, MAIN_FRAME
)
PACKAGED_FRAME = f"com.example.{MAIN_FRAME}"


def make_driver_case(*lines):
    return lambda a: [a.section(1, *lines), a.section(3, DECOY_TRACE)]


def make_app_master_case(exception, *frames):
    return make_driver_case(
        app_name_entry(),
        make_stack_trace(APP_MASTER_ERROR, exception, *frames),
        failure(exception),
    )


def make_executor_case(*lines, blamed=2, logged_by=2):
    def build_records(a):
        driver = a.section(
            1,
            app_name_entry(),
            stage_failure_entry(a.blame(blamed)),
            failure(SPARK_EXCEPTION),
        )
        return [driver, a.section(logged_by, *lines), a.section(7, DECOY_TRACE)]

    return build_records


# Expected values are (rule number, category, exception, stage, source line).
CASES = {
    "missing class": (
        make_driver_case(failure(CLASS_NOT_FOUND)),
        (1, 1, CLASS_NOT_FOUND, -1, -1),
    ),
    "getter trace cut off": (
        make_driver_case(
            app_name_entry(), stage_failure_entry(), entry(RESULT_GETTER_ERROR[:-1])
        ),
        (2, 9, "ErrorDriver", 2, 40),
    ),
    "getter trace": (
        make_driver_case(
            make_stack_trace(RESULT_GETTER_ERROR, OUT_OF_MEMORY), stage_failure_entry()
        ),
        (3, 4, OUT_OF_MEMORY, 2, 40),
    ),
    "getter trace without a stage": (
        make_driver_case(make_stack_trace(RESULT_GETTER_ERROR, OUT_OF_MEMORY)),
        (3, 4, OUT_OF_MEMORY, -1, -1),
    ),
    "bad setting": (
        make_driver_case(
            make_stack_trace(SPARK_CONTEXT_ERROR, "a.B", MAIN_FRAME),
            failure(ILLEGAL_ARGUMENT),
        ),
        (4, 1, "a.B", -1, -1),
    ),
    "bad setting without a trace": (
        make_driver_case(failure(ILLEGAL_ARGUMENT)),
        (4, 1, "Log incomplete", -1, -1),
    ),
    "one-word name": (
        make_driver_case(app_name_entry("Job1"), failure(ILLEGAL_ARGUMENT)),
        (4, 1, "Log incomplete", -1, -1),
    ),
    "no trace": (
        make_driver_case(app_name_entry(), failure(OUT_OF_MEMORY)),
        (5, 9, "ErrorDriver", -1, -1),
    ),
    "no final status": (
        make_driver_case(app_name_entry()),
        (5, 9, "ErrorDriver", -1, -1),
    ),
    "bare class as the reason": (
        make_driver_case(failure(CLASS_NOT_FOUND, "")),
        (5, 9, "ErrorDriver", -1, -1),
    ),
    "only the first trace counts": (
        make_driver_case(
            entry(APP_MASTER_ERROR), make_stack_trace(APP_MASTER_ERROR, "a.B")
        ),
        (5, 9, "ErrorDriver", -1, -1),
    ),
    "invalid input": (
        make_app_master_case(INVALID_INPUT, SPARK_FRAME, MAIN_FRAME),
        (6, 2, INVALID_INPUT, -1, 21),
    ),
    "spark call in main": (
        make_app_master_case("a.B", SPARK_FRAME, MAIN_FRAME),
        (7, 7, "a.B", -1, 21),
    ),
    "scala call in main": (
        make_app_master_case("a.B", SCALA_FRAME, MAIN_FRAME),
        (8, 3, "a.B", -1, 21),
    ),
    "closure wins": (
        make_app_master_case(
            "a.B", SPARK_FRAME, MAIN_FRAME, SCALA_FRAME, CLOSURE_FRAME
        ),
        (8, 3, "a.B", -1, 33),
    ),
    "other call in main": (
        make_app_master_case("a.B", JDK_FRAME, MAIN_FRAME),
        (9, 9, "a.B", -1, 21),
    ),
    "packaged class": (
        make_app_master_case("a.B", SPARK_FRAME, PACKAGED_FRAME),
        (9, 9, "a.B", -1, -1),
    ),
    "exception without a colon": (
        make_driver_case(entry(APP_MASTER_ERROR), " a.B c"),
        (9, 9, " a.B c", -1, -1),
    ),
    "results too large": (
        make_driver_case(stage_failure_entry(MAX_RESULT_SIZE_MESSAGE), failure("a.B")),
        (10, 4, "a.B", 2, 40),
    ),
    "first of two stages": (
        make_driver_case(stage_failure_entry(), stage_failure_entry(stage=3)),
        (11, 8, "Exception", 2, 40),
    ),
    "oversized stage": (
        make_driver_case(
            stage_failure_entry(stage=2**31), stage_failure_entry(stage=3)
        ),
        (11, 8, "Exception", 3, 40),
    ),
    "id ends the line": (
        lambda a: [a.section(1, stage_failure_entry(a.container(2)))],
        (11, 8, "Exception", 2, 40),
    ),
    "executor without a trace": (make_executor_case(), (12, 8, SPARK_EXCEPTION, 2, 40)),
    "executor without a log": (
        make_executor_case(DECOY_TRACE, blamed=9),
        (12, 8, SPARK_EXCEPTION, 2, 40),
    ),
    "no user frame": (
        make_executor_case(
            make_stack_trace(EXECUTOR_ERROR, "a.B", SPARK_FRAME), DECOY_TRACE
        ),
        (13, 6, "a.B", 2, 40),
    ),
    "gap in the numbers": (
        make_executor_case(
            make_stack_trace(EXECUTOR_ERROR, "a.B"), blamed=4, logged_by=4
        ),
        (13, 6, "a.B", 2, 40),
    ),
    "spark in an executor": (
        make_executor_case(
            make_stack_trace(EXECUTOR_ERROR, "a.B", SPARK_FRAME, CLOSURE_FRAME)
        ),
        (14, 6, "a.B", 2, 33),
    ),
    "scala in an executor": (
        make_executor_case(
            make_stack_trace(EXECUTOR_ERROR, "a.B", SCALA_FRAME, CLOSURE_FRAME)
        ),
        (15, 5, "a.B", 2, 33),
    ),
    "other code in an executor": (
        make_executor_case(
            make_stack_trace(EXECUTOR_ERROR, "a.B", JDK_FRAME, CLOSURE_FRAME)
        ),
        (16, 9, "a.B", 2, 33),
    ),
    "missing class beats getter": (
        make_driver_case(
            make_stack_trace(RESULT_GETTER_ERROR, "a.B"), failure(CLASS_NOT_FOUND)
        ),
        (1, 1, CLASS_NOT_FOUND, -1, -1),
    ),
    "getter beats blame": (
        lambda a: [
            a.section(
                1,
                make_stack_trace(RESULT_GETTER_ERROR, "a.B"),
                stage_failure_entry(a.blame(2)),
            )
        ],
        (3, 4, "a.B", 2, 40),
    ),
    "blame beats result size": (
        lambda a: [
            a.section(1, stage_failure_entry(f"{MAX_RESULT_SIZE_MESSAGE} {a.blame(2)}"))
        ],
        (12, 8, "Exception", 2, 40),
    ),
    "last of two blamed": (
        lambda a: [
            a.section(1, stage_failure_entry(a.blame(3) + a.blame(2))),
            a.section(2, make_stack_trace(EXECUTOR_ERROR, "a.B")),
            a.section(3, DECOY_TRACE),
        ],
        (13, 6, "a.B", 2, 40),
    ),
    "lowest container is the Spark driver": (
        lambda a: [a.section(10, success()), a.section(2, failure(CLASS_NOT_FOUND))],
        (1, 1, CLASS_NOT_FOUND, -1, -1),
    ),
    "fullest copy": (
        lambda a: [
            a.section(1, *["program output"] * 9),
            a.section(1, app_name_entry()),
            a.section(1, app_name_entry(), failure(CLASS_NOT_FOUND)),
        ],
        (1, 1, CLASS_NOT_FOUND, -1, -1),
    ),
    "carriage returns": (
        lambda a: [
            record.replace("\n", "\r\n")
            for record in make_app_master_case("a.B", SPARK_FRAME, MAIN_FRAME)(a)
        ],
        (7, 7, "a.B", -1, 21),
    ),
    "success": (make_driver_case(app_name_entry(), success()), None),
    "success beside a failure": (
        make_driver_case(failure(CLASS_NOT_FOUND), success()),
        None,
    ),
}


@pytest.fixture(scope="module")
def sections(spark):
    records = [
        record
        for app, (build_records, _) in enumerate(CASES.values())
        for record in build_records(Attempt(app))
    ]
    return parse_container_sections(
        create_text_df(spark, [*records, None, "", "a preamble"])
    )


def diagnoses_by_case(diagnoses):
    rows = collect_sorted_rows(
        diagnoses, "app_id", "rule_no", "category", "exception", "stage", "source_line"
    )
    return {list(CASES)[app]: tuple(diagnosis) for app, *diagnosis in rows}


@pytest.fixture(scope="module")
def verdicts(sections):
    return diagnoses_by_case(diagnose_attempts(sections))


@pytest.mark.parametrize("case", CASES)
def test_diagnosis_matches_expected(verdicts, case):
    assert verdicts.get(case) == CASES[case][1]


def test_relaxed_conventions_change_only_expected_cases(sections, verdicts):
    relaxed = diagnoses_by_case(diagnose_attempts(sections, RELAXED))
    assert {
        case: diagnosis
        for case, diagnosis in relaxed.items()
        if diagnosis != verdicts[case]
    } == {
        "one-word name": (5, 9, "ErrorDriver", -1, -1),
        "packaged class": (7, 7, "a.B", -1, 21),
    }
