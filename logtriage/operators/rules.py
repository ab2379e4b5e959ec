"""The nine error categories and the sixteen rules that assign them.

Each rule is a tuple of SQL expressions over an attempt's evidence (see ``logtriage.operators.diagnosis``). Rules are
evaluated in order, and the first match determines the verdict.
"""

from enum import IntEnum
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtriage import formats


class Category(IntEnum):
    LAUNCH = 1
    INVALID_INPUT = 2
    CODE_IN_DRIVER = 3
    TRANSFER_TO_DRIVER = 4
    CODE_IN_EXECUTOR = 5
    SHUFFLE_OR_READ = 6
    SPARK_IN_DRIVER = 7
    EXECUTOR_WITHOUT_TRACE = 8
    UNKNOWN = 9


class Rule(NamedTuple):
    number: int
    condition: str
    category: Category
    exception: str
    stage: str = "NULL"
    line: str = "NULL"


_NO_DRIVER_TRACE = f"'{formats.UNREADABLE_DRIVER_TRACE}'"


def _with_precondition(condition: str, *rules: Rule) -> tuple[Rule, ...]:
    return tuple(
        rule._replace(condition=f"({condition}) AND ({rule.condition})")
        for rule in rules
    )


MISSING_CLASS_RULES = (
    Rule(
        1,
        f"am_exception = '{formats.CLASS_NOT_FOUND}'",
        Category.LAUNCH,
        "am_exception",
    ),
)

RESULT_FETCH_RULES = _with_precondition(
    "getter_error",
    Rule(
        2,
        "getter_type IS NULL",
        Category.UNKNOWN,
        _NO_DRIVER_TRACE,
        "stage",
        "stage_line",
    ),
    Rule(3, "TRUE", Category.TRANSFER_TO_DRIVER, "getter_type", "stage", "stage_line"),
)

STARTUP_RULES = _with_precondition(
    f"am_exception = '{formats.ILLEGAL_ARGUMENT}'",
    Rule(
        4,
        "app_name IS NULL",
        Category.LAUNCH,
        f"coalesce(context_type, '{formats.UNREADABLE_STARTUP_TRACE}')",
    ),
)

DRIVER_RULES = _with_precondition(
    "stage IS NULL",
    Rule(5, "master_type IS NULL", Category.UNKNOWN, _NO_DRIVER_TRACE),
    Rule(
        6,
        f"master_type = '{formats.INVALID_INPUT}'",
        Category.INVALID_INPUT,
        "master_type",
        line="master_line",
    ),
    Rule(
        7,
        "master_origin = 'spark'",
        Category.SPARK_IN_DRIVER,
        "master_type",
        line="master_line",
    ),
    Rule(
        8,
        "master_origin = 'scala'",
        Category.CODE_IN_DRIVER,
        "master_type",
        line="master_line",
    ),
    Rule(9, "TRUE", Category.UNKNOWN, "master_type", line="master_line"),
)

STAGE_RULES = _with_precondition(
    "executor_no IS NULL",
    Rule(
        10,
        "result_too_large",
        Category.TRANSFER_TO_DRIVER,
        "am_exception",
        "stage",
        "stage_line",
    ),
    Rule(
        11,
        "TRUE",
        Category.EXECUTOR_WITHOUT_TRACE,
        "am_exception",
        "stage",
        "stage_line",
    ),
)

EXECUTOR_RULES = (
    Rule(
        12,
        "executor_type IS NULL",
        Category.EXECUTOR_WITHOUT_TRACE,
        "am_exception",
        "stage",
        "stage_line",
    ),
    Rule(
        13,
        "executor_line IS NULL",
        Category.SHUFFLE_OR_READ,
        "executor_type",
        "stage",
        "stage_line",
    ),
    Rule(
        14,
        "executor_origin = 'spark'",
        Category.SHUFFLE_OR_READ,
        "executor_type",
        "stage",
        "executor_line",
    ),
    Rule(
        15,
        "executor_origin = 'scala'",
        Category.CODE_IN_EXECUTOR,
        "executor_type",
        "stage",
        "executor_line",
    ),
    Rule(16, "TRUE", Category.UNKNOWN, "executor_type", "stage", "executor_line"),
)

LAUNCH_AND_FETCH_RULES = (*MISSING_CLASS_RULES, *RESULT_FETCH_RULES, *STARTUP_RULES)
RULES = (*LAUNCH_AND_FETCH_RULES, *DRIVER_RULES, *STAGE_RULES, *EXECUTOR_RULES)


def verdict() -> Column:
    """Return the first matching rule's ``category``, ``exception``, ``stage``, ``source_line`` and ``rule_no``."""
    when_clauses = [
        f"WHEN {rule.condition} THEN struct({rule.category:d} AS category, {rule.exception} AS exception, "
        f"coalesce({rule.stage}, {formats.MISSING_NUMBER}) AS stage, "
        f"coalesce({rule.line}, {formats.MISSING_NUMBER}) AS source_line, {rule.number} AS rule_no)"
        for rule in RULES
    ]
    return F.expr(f"CASE {' '.join(when_clauses)} END")
