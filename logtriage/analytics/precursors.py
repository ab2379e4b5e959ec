"""Sequential pattern mining of the warnings and errors that precede a failure, using PrefixSpan (Pei et al., 2001).

An attempt's *precursors* are the first occurrences of its warning and error templates. The projected database has one
row per attempt and frequent pattern it contains, holding the suffix of later precursors. Each iteration extends the
patterns from those suffixes and keeps the frequent extensions. A pattern can only be frequent if its prefix is, so
this pruning loses no results.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize_as_table
from logtriage.distributed.joins import lookup
from logtriage.functions import entries
from logtriage.functions.times import millis_between
from logtriage.keys import ATTEMPT_KEY
from logtriage.operators.containers import read_container_logs
from logtriage.operators.entries import problem_lines_column
from logtriage.operators.history import finished


def failure_precursors(
    history: DataFrame,
    sections: DataFrame,
    min_lead_ms: int,
    min_failures: int,
    min_share: Fraction,
) -> DataFrame:
    """Return every precursor sequence (``chain``) found in at least ``min_failures`` and ``min_share`` of failures.

    Timestamps in a sequence strictly increase, and only precursors logged at least ``min_lead_ms`` before the attempt
    ended count. Each row has the number of finished ``attempts`` containing the sequence, the ``failures`` among them,
    and the mean lead time from its last precursor to the failure.
    """
    ended = finished(history).filter("ended_at IS NOT NULL")
    attempts = materialize_as_table(
        ended.selectExpr(*ATTEMPT_KEY, "status = 'failed' AS failed", "ended_at")
    )
    min_support = max(
        min_failures, math.ceil(min_share * attempts.filter("failed").count())
    )
    precursors = materialize_as_table(
        _extract_precursors(sections, attempts).filter(F.col("lead_ms") >= min_lead_ms)
    )

    templates = _assign_chain_ids(
        _filter_by_min_support(precursors, min_support, "template").withColumn(
            "chain", F.col("template")
        )
    )
    template_ids = templates.selectExpr("chain_id AS sign_id", "template")
    by_attempt = lookup(precursors, template_ids, ["template"]).groupBy(
        *ATTEMPT_KEY, "failed"
    )
    sequences = by_attempt.agg(
        F.expr("collect_list(struct(sign_id, lead_ms)) AS later")
    )
    projected = _filter_extendable_sequences(
        _extend_sequences(sequences).withColumn("chain_id", F.col("sign_id"))
    )
    levels = [templates]
    while not projected.isEmpty():
        candidates = _extend_sequences(
            projected.withColumnRenamed("chain_id", "prefix_id")
        )
        prefixes = levels[-1].selectExpr("chain_id AS prefix_id", "chain AS prefix")
        frequent = (
            _filter_by_min_support(candidates, min_support, "prefix_id", "sign_id")
            .join(prefixes, "prefix_id")
            .join(template_ids, "sign_id")
        )
        levels.append(
            _assign_chain_ids(
                frequent.withColumn("chain", F.concat_ws("\n", "prefix", "template"))
            )
        )
        projected = _filter_extendable_sequences(
            lookup(candidates, levels[-1], ["prefix_id", "sign_id"])
        )
    columns = [
        "chain",
        "attempts",
        "failures",
        "failures / attempts AS failure_rate",
        "mean_lead_ms",
    ]
    return reduce(DataFrame.union, [level.selectExpr(*columns) for level in levels])


def _extract_precursors(sections: DataFrame, attempts: DataFrame) -> DataFrame:
    logs = read_container_logs(sections, problem_lines_column())
    line = F.col("line")
    lines = logs.select(*ATTEMPT_KEY, F.explode("entry_lines").alias("line"))
    first_occurrences = lines.groupBy(
        *ATTEMPT_KEY, entries.template(line).alias("template")
    ).agg(F.min(entries.logged_at(line)).alias("logged_at"))
    lead_ms = millis_between(F.col("logged_at"), F.col("ended_at"))
    return lookup(first_occurrences, attempts, ATTEMPT_KEY).select(
        *ATTEMPT_KEY, "failed", "template", lead_ms.alias("lead_ms")
    )


def _extend_sequences(sequences: DataFrame) -> DataFrame:
    return sequences.select("*", F.inline("later"))


def _filter_extendable_sequences(sequences: DataFrame) -> DataFrame:
    """Trim ``later`` to the precursors after the pattern's last item, and drop rows with an empty suffix."""
    suffix = F.filter(
        "later", lambda precursor: precursor["lead_ms"] < F.col("lead_ms")
    ).alias("later")
    return materialize_as_table(
        sequences.select("failed", "chain_id", suffix).filter("size(later) > 0")
    )


def _filter_by_min_support(
    occurrences: DataFrame, min_support: int, *pattern_columns: str
) -> DataFrame:
    counts = occurrences.groupBy(*pattern_columns).agg(
        F.count("*").alias("attempts"),
        F.count_if("failed").alias("failures"),
        F.expr("avg(lead_ms) FILTER (WHERE failed) AS mean_lead_ms"),
    )
    return counts.filter(F.col("failures") >= min_support)


def _assign_chain_ids(patterns: DataFrame) -> DataFrame:
    return materialize_as_table(
        patterns.withColumn("chain_id", F.monotonically_increasing_id())
    )
