"""Extract attempt outcome signals from a Spark driver log. If several lines match, the first is used."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtriage import formats
from logtriage.formats import STRICT, Conventions
from logtriage.functions.forms import anchor_pattern


def succeeded(log: str) -> Column:
    return F.contains(log, F.lit(formats.SUCCESS_PHRASE))


def getter_error(log: str) -> Column:
    """Return whether a task result getter thread crashed."""
    return F.contains(log, F.lit(formats.ERROR_MARKERS["getter"]))


def result_too_large(log: str) -> Column:
    return F.contains(log, F.lit(formats.RESULT_TOO_LARGE_PHRASE))


def final_exception(log: str) -> Column:
    """Return the exception that the ApplicationMaster reported as the failure reason."""
    return F.coalesce(
        formats.FINAL_FAILURE.first_in(log)["exception"],
        F.lit(formats.UNNAMED_EXCEPTION),
    )


def application_name(log: str, conventions: Conventions = STRICT) -> Column:
    return conventions.submission.first_in(log)["app_name"]


def failed_stage(log: str) -> Column:
    """Return a struct of ``stage``, ``stage_line`` and ``stage_message``, or null if no stage failed."""
    return formats.FAILED_STAGE.first_in(log)


def blamed_container(stage_message_col: str) -> Column:
    """Return the number of the last container referenced in the middle of a stage failure message, or null."""
    digits = F.regexp_extract(
        stage_message_col, anchor_pattern(formats.BLAMED_CONTAINER), 1
    )
    return F.nullif(digits, F.lit("")).try_cast("int")
