"""Backtest a policy that temporarily excludes a host after its executors are blamed repeatedly.

Each exclusion depends on when the previous one ended, but no task scans a host's history sequentially. Every timestamp
with enough strikes is a candidate start, and points to the first candidate whose strikes all follow its own exclusion.
The actual starts are those reachable from the host's first candidate, and are found by pointer doubling.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize_as_table
from logtriage.distributed.joins import lookup
from logtriage.distributed.ordered import number_rows, running
from logtriage.functions.times import epoch_millis, from_epoch_millis
from logtriage.keys import CONTAINER_KEY

_COUNT_COLUMNS = ["strikes", "displaced", "displaced_blamed"]


@dataclass(frozen=True)
class ExclusionPolicy:
    """Exclude a host for ``rest_ms`` once it reaches ``strikes`` within ``look_back_ms`` since its last exclusion."""

    strikes: int
    look_back_ms: int
    rest_ms: int

    def __post_init__(self):
        if self.strikes < 1 or self.look_back_ms < 0 or self.rest_ms < 1:
            raise ValueError(
                "A policy needs at least one strike, a look-back of 0 or more and a rest of some length."
            )


def compute_host_exclusions(executors: DataFrame, policy: ExclusionPolicy) -> DataFrame:
    """Return one row per host exclusion, given container spans with ``is_blamed``.

    Each release of a blamed executor is a strike. ``strikes`` counts those that triggered the exclusion, ``displaced``
    counts executors allocated on the host strictly within it, and ``displaced_blamed`` counts the blamed ones among
    them. A displaced executor can still count as a strike.
    """
    time_cols = [
        epoch_millis(F.col(f"{event}_at")).alias(f"{event}_ms")
        for event in ("allocated", "released")
    ]
    executors = materialize_as_table(
        executors.select("host", *CONTAINER_KEY, "is_blamed", *time_cols)
    )
    strikes = executors.filter("is_blamed AND released_ms IS NOT NULL")
    candidates = materialize_as_table(
        _with_next_start(_find_candidate_starts(strikes, policy), policy)
    )
    actual_starts = _find_reachable_starts(candidates).join(
        candidates, ["host", "start_ms"]
    )
    previous_ends = actual_starts.selectExpr(
        "host", "next_ms AS start_ms", f"start_ms + {policy.rest_ms} AS rested_ms"
    )
    exclusions = actual_starts.join(
        previous_ends, ["host", "start_ms"], "left"
    ).selectExpr(
        "host",
        "start_ms",
        f"start_ms + {policy.rest_ms} AS end_ms",
        f"greatest(start_ms - {policy.look_back_ms}, rested_ms) AS counted_from_ms",
    )
    return _with_counts(exclusions, strikes, executors).select(
        "host",
        from_epoch_millis(F.col("start_ms")).alias("excluded_from"),
        from_epoch_millis(F.col("end_ms")).alias("excluded_until"),
        *_COUNT_COLUMNS,
    )


def _find_candidate_starts(strikes: DataFrame, policy: ExclusionPolicy) -> DataFrame:
    """Return each ``start_ms`` with enough strikes in its look-back, and ``first_ms``, its earliest required strike."""
    numbered = materialize_as_table(
        number_rows(strikes, ["host"], ["released_ms", *CONTAINER_KEY], "strike_no")
    )
    first_strikes = numbered.selectExpr(
        "host",
        f"strike_no + {policy.strikes - 1} AS strike_no",
        "released_ms AS first_ms",
    )
    paired = numbered.join(first_strikes, ["host", "strike_no"]).filter(
        f"released_ms - first_ms <= {policy.look_back_ms}"
    )
    return paired.groupBy("host", F.col("released_ms").alias("start_ms")).agg(
        F.max("first_ms").alias("first_ms")
    )


def _with_next_start(starts: DataFrame, policy: ExclusionPolicy) -> DataFrame:
    """Scan in reverse time for ``next_ms``, the earliest start whose first strike is at or after the exclusion ends."""
    events_expr = f"stack(2, -first_ms, FALSE, -(start_ms + {policy.rest_ms}), TRUE) AS (ago, is_end)"
    maxima = {"minus_next_ms": F.expr("if(is_end, NULL, -start_ms)")}
    scanned = running(
        starts.selectExpr("*", events_expr),
        ["host"],
        ["ago", "is_end", "start_ms"],
        maxima=maxima,
    )
    return scanned.filter("is_end").selectExpr(
        "host", "start_ms", "-minus_next_ms AS next_ms"
    )


def _find_reachable_starts(starts: DataFrame) -> DataFrame:
    """Follow each host's path of starts by pointer doubling. ``n`` iterations cover its first ``2 ** n`` starts."""
    reached = starts.groupBy("host").agg(F.min("start_ms").alias("start_ms"))
    pointers = starts.dropna()
    while True:
        new_starts = reached.join(pointers, ["host", "start_ms"]).selectExpr(
            "host", "next_ms AS start_ms"
        )
        if (new_starts := materialize_as_table(new_starts)).isEmpty():
            return reached
        next_hops = pointers.selectExpr(
            "host", "start_ms AS next_ms", "next_ms AS far_ms"
        )
        doubled = lookup(pointers, next_hops, ["host", "next_ms"]).selectExpr(
            "host", "start_ms", "far_ms AS next_ms"
        )
        reached = reached.union(new_starts)
        pointers = materialize_as_table(doubled)


def _with_counts(
    exclusions: DataFrame, strikes: DataFrame, executors: DataFrame
) -> DataFrame:
    """Compute each exclusion's counts as differences between the host's running totals at two timestamps."""
    events = (
        strikes.selectExpr(
            "host",
            "released_ms AS ms",
            "1 AS strikes",
            "0 AS displaced",
            "0 AS displaced_blamed",
        )
        .union(executors.selectExpr("host", "allocated_ms", "0", "1", "int(is_blamed)"))
        .groupBy("host", "ms")
        .agg(*[F.sum(name).alias(f"new_{name}") for name in _COUNT_COLUMNS])
    )
    boundaries = exclusions.selectExpr(
        "*",
        "stack(3, counted_from_ms - 1, -1, 0, start_ms, 1, -1, end_ms - 1, 0, 1) AS (ms, of_strikes, of_displaced)",
    )
    # Event rows have a null ``start_ms``, so they sort before boundary rows with the same timestamp.
    totals = running(
        events.unionByName(boundaries, allowMissingColumns=True),
        ["host"],
        ["ms", "start_ms"],
        sums={name: F.zeroifnull(f"new_{name}") for name in _COUNT_COLUMNS},
    )
    return (
        totals.filter("start_ms IS NOT NULL")
        .groupBy("host", "start_ms", "end_ms")
        .agg(
            F.expr("sum(of_strikes * strikes) AS strikes"),
            F.expr("sum(of_displaced * displaced) AS displaced"),
            F.expr("sum(of_displaced * displaced_blamed) AS displaced_blamed"),
        )
    )
