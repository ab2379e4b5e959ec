"""Parsing and arithmetic for log timestamps, represented as ``timestamp_ntz``.

``date_trunc``, ``timestampdiff`` and ``unix_millis`` use the session time zone and shift timestamps that fall in a
daylight saving gap. These functions use only interval arithmetic, so results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtriage.formats import RM_TIME
from logtriage.functions.forms import sql_string

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_RM_TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss,SSS")
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MILLISECOND = "INTERVAL '0.001' SECOND"


def parse_rm_time(text_col: str) -> Column:
    """Parse the leading ResourceManager timestamp; return null if it is missing or invalid."""
    timestamp_regex = sql_string(rf"\A(?!0000){RM_TIME}")
    iso_time = f"replace(substr({text_col}, 1, {_RM_TIME_LENGTH}), ',', '.')"
    return F.expr(
        f"if({text_col} RLIKE {timestamp_regex}, try_cast({iso_time} AS timestamp_ntz), NULL)"
    )


def parse_log_time(timestamp_str: Column) -> Column:
    """Parse a container log timestamp in ``yy/MM/dd HH:mm:ss`` format; return null if it is invalid."""
    return F.concat(
        F.lit("20"), F.replace(timestamp_str, F.lit("/"), F.lit("-"))
    ).try_cast("timestamp_ntz")


def millis_to_interval(millis: Column | int) -> Column:
    """Convert milliseconds to an interval."""
    return F.expr(_MILLISECOND) * millis


def millis_between(start: Column, end: Column) -> Column:
    return F.call_function("div", end - start, F.expr(_MILLISECOND))


def epoch_millis(timestamp: Column) -> Column:
    return millis_between(F.expr(_EPOCH), timestamp)


def epoch_micros(timestamp: Column) -> Column:
    return F.call_function(
        "div", timestamp - F.expr(_EPOCH), F.expr("INTERVAL '0.000001' SECOND")
    )


def from_epoch_millis(millis: Column) -> Column:
    return F.expr(_EPOCH) + millis_to_interval(millis)


def time_bucket(timestamp: Column, bucket_ms: int) -> Column:
    """Return the index of the epoch-aligned bucket of width ``bucket_ms`` that contains ``timestamp``."""
    return F.floor(epoch_millis(timestamp) / bucket_ms)
