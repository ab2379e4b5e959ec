"""Attempt state transitions in the ResourceManager."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.ordered import running
from logtriage.formats import STATE_CHANGE
from logtriage.functions.times import millis_between, parse_rm_time
from logtriage.keys import ATTEMPT_KEY
from logtriage.operators.events import parse_lines_with_format


def state_dwell_times(lines: DataFrame) -> DataFrame:
    """Compute how long attempts spent in the source state of each type of transition.

    Each transition is split into an exit event and an entry event. A running maximum matches each exit to the latest
    entry into that state. On timestamp ties entries sort first, except that a self-transition exits before it enters,
    so it is never matched with itself.
    """
    transitions = (
        parse_lines_with_format(lines, STATE_CHANGE)
        .select(
            *ATTEMPT_KEY,
            "from_state",
            "to_state",
            parse_rm_time("event_time").alias("changed_at")
        )
        .filter("changed_at IS NOT NULL")
        .distinct()
    )
    state_events = transitions.selectExpr(
        "*",
        """inline(array(
            struct(from_state AS state, if(from_state = to_state, 2, 4) AS turn, FALSE AS arrival),
            struct(to_state AS state, if(from_state = to_state, 3, 1) AS turn, TRUE AS arrival)))""",
    )
    entered_at = F.expr("if(arrival, changed_at, NULL)")
    matched = running(
        state_events,
        [*ATTEMPT_KEY, "state"],
        ["changed_at", "turn"],
        maxima={"entered_at": entered_at},
    )
    dwell_ms = millis_between(F.col("entered_at"), F.col("changed_at"))
    return (
        matched.filter("NOT arrival")
        .groupBy("from_state", "to_state")
        .agg(
            F.count("*").alias("changes"),
            F.count(dwell_ms).alias("timed_changes"),
            F.avg(dwell_ms).alias("mean_ms"),
            F.max(dwell_ms).alias("max_ms"),
        )
    )
