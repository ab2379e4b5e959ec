"""Parsing of container log entries.

An entry is a ``<time> <level> <logger>: <message>`` line followed by any continuation lines without a timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtriage.formats import ALL_LEVELS, BLANKS, LOG_TIME
from logtriage.functions.forms import sql_string
from logtriage.functions.times import parse_log_time

PLACEHOLDER = "<*>"

_TIME_LENGTH = len("yy/MM/dd HH:mm:ss")
# Anchored to the start of a token and never backtracks, so it runs in linear time even on very long tokens.
_TOKEN_WITH_DIGIT = rf"(?<![^{BLANKS}])[^{BLANKS}0123456789]*+\d[^{BLANKS}]*"


def entry_lines(log_col: str, levels: Sequence[str] = ALL_LEVELS) -> Column:
    """Return the first line of each entry at the given log levels, in order."""
    pattern_sql = sql_string(rf"\A{_entry_start_pattern(levels)}")
    return F.expr(rf"filter(split({log_col}, '\n'), line -> line RLIKE {pattern_sql})")


def split_entries(log_col: str) -> Column:
    """Split a log into entries. Element 0 holds any text before the first entry, so entry ``n`` is element ``n``."""
    return F.split(
        F.concat(F.lit("\n"), F.col(log_col)),
        rf"\n(?={_entry_start_pattern(ALL_LEVELS)})",
    )


def logged_at(line: Column) -> Column:
    return parse_log_time(F.substring(line, 1, _TIME_LENGTH))


def log_level(line: Column) -> Column:
    return F.substring_index(_level_and_logger(line), " ", 1)


def logger(line: Column) -> Column:
    return F.substring_index(_level_and_logger(line), " ", -1)


def message(line: Column) -> Column:
    return F.substr(line, F.instr(line, ": ") + 2)


def template(line: Column) -> Column:
    """Build a log template by removing the timestamp and replacing message tokens that contain a digit with ``<*>``."""
    return F.concat(
        _level_and_logger(line), F.lit(": "), mask_tokens_with_digits(message(line))
    )


def mask_tokens_with_digits(text: Column) -> Column:
    return F.regexp_replace(text, _TOKEN_WITH_DIGIT, PLACEHOLDER)


def _level_and_logger(line: Column) -> Column:
    return F.substr(F.substring_index(line, ": ", 1), F.lit(_TIME_LENGTH + 2))


def _entry_start_pattern(levels: Sequence[str]) -> str:
    return rf"{LOG_TIME} (?:{'|'.join(levels)}) [^:{BLANKS}]+: "
