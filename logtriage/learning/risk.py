"""Predict an attempt's failure probability at launch, using point-in-time features from the ResourceManager log."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize
from logtriage.distributed.joins import lookup
from logtriage.distributed.ordered import running
from logtriage.functions.times import millis_to_interval, parse_rm_time
from logtriage.keys import APPLICATION_KEY, ATTEMPT_KEY
from logtriage.operators.attempts import has_failure_signal
from logtriage.operators.events import REPORT_FORMATS, rm_events
from logtriage.sources.sinks import write_table

MODEL_FOLDER = "risk_model"
FEATURES = ["user_log_odds", "application_log_odds", "is_retry"]

_PRIOR_RISK = 0.5
# Additive smoothing: added to both the failure count and the success count.
_PRIOR_PSEUDOCOUNT = 2


def train_risk_model(lines: DataFrame, split_at: str, output_dir: str) -> DataFrame:
    """Fit a logistic regression on attempts launched before ``split_at`` and predict ``risk`` for every attempt.

    Writes ``risk_model``, ``risk_predictions`` and ``risk_quality`` (ROC AUC) to ``output_dir``.
    """
    is_train = F.col("started_at") < F.lit(split_at).cast("timestamp_ntz")
    examples = materialize(
        build_launch_features(lines).withColumn(
            "subset", F.when(is_train, "train").otherwise("test")
        )
    )
    train_df = examples.filter("subset = 'train'")
    if train_df.isEmpty():
        scored_df = examples.withColumn("risk", F.lit(_PRIOR_RISK))
    else:
        model = _fit(train_df)
        model.write().overwrite().save(f"{output_dir}/{MODEL_FOLDER}")
        scored_df = predict_risk(model, examples)
    saved_predictions = write_table(
        scored_df.select(*ATTEMPT_KEY, "subset", "failed", "risk"),
        output_dir,
        "risk_predictions",
    )
    write_table(area_under_roc(saved_predictions), output_dir, "risk_quality")
    return saved_predictions


def predict_risk(model: PipelineModel, examples: DataFrame) -> DataFrame:
    return model.transform(examples).select(
        *examples.columns, vector_to_array("probability")[1].alias("risk")
    )


def build_launch_features(lines: DataFrame) -> DataFrame:
    """Return each finished attempt with ``started_at``, ``failed`` and its ``FEATURES`` as of launch time."""
    attempts = materialize(_get_point_in_time_attempts(lines))
    return (
        attempts.filter("started_at IS NOT NULL AND failed IS NOT NULL")
        .join(_compute_historical_log_odds(attempts), ATTEMPT_KEY)
        .withColumn("is_retry", F.expr("double(attempt > 1)"))
        .select(*ATTEMPT_KEY, "started_at", "failed", *FEATURES)
    )


def area_under_roc(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC per subset: the probability that a failure ranks above a success, with ties counted as half.

    The window runs over distinct risk scores, so its size is bounded by the number of discretized feature combinations.
    """
    return (
        predictions.groupBy("subset", "risk")
        .agg(
            F.count_if("failed").alias("failures"),
            F.expr("count_if(NOT failed) AS successes"),
        )
        .withColumn(
            "outranked",
            F.expr(
                "sum(successes) OVER (PARTITION BY subset ORDER BY risk) - successes / 2"
            ),
        )
        .groupBy("subset")
        .agg(
            F.expr("sum(failures + successes) AS attempts"),
            F.expr(
                "try_divide(sum(failures * outranked), double(sum(failures)) * sum(successes)) AS area_under_roc"
            ),
        )
    )


def _get_point_in_time_attempts(lines: DataFrame) -> DataFrame:
    """Return each attempt's outcome and user, with the timestamps at which they became available in the log."""
    events = rm_events(
        lines,
        {
            kind: fmt.with_text()
            for kind, fmt in REPORT_FORMATS.items()
            if kind != "allocation"
        },
    )
    event_summary = materialize(
        events.withColumn("at", parse_rm_time("line_text"))
        .groupBy(*ATTEMPT_KEY)
        .agg(
            *[
                F.expr(f"min(if(kind = '{kind}', at, NULL)) AS {kind}_at")
                for kind in ("start", "end", "exit")
            ],
            F.min(F.when(has_failure_signal(), F.col("at"))).alias("failure_at"),
            F.expr("bool_or(kind = 'end') AND bool_or(kind = 'exit') AS is_finished"),
            F.bool_or(has_failure_signal().eqNullSafe(True)).alias("has_failure"),
            F.expr(
                "min(if(kind = 'activation' AND at IS NOT NULL, struct(at, user_name), NULL)) AS activation"
            ),
        )
    )
    app_users = event_summary.filter("attempt IS NULL").selectExpr(
        *APPLICATION_KEY, "activation.user_name", "activation.at AS user_known_at"
    )
    # Prevent label leakage: an outcome is only known after the attempt's own launch, regardless of log timestamps.
    outcome_known_at = F.when(
        F.col("end_at").isNotNull() & F.col("exit_at").isNotNull(),
        F.greatest("end_at", "exit_at", F.col("start_at") + millis_to_interval(1)),
    )
    failure_known_at = F.when(
        outcome_known_at.isNotNull() & F.col("failure_at").isNotNull(),
        F.greatest(outcome_known_at, "failure_at"),
    )
    return lookup(
        event_summary.filter("attempt IS NOT NULL"), app_users, APPLICATION_KEY, "left"
    ).select(
        *ATTEMPT_KEY,
        "user_name",
        "user_known_at",
        F.col("start_at").alias("started_at"),
        F.expr("if(is_finished, has_failure, NULL) AS failed"),
        outcome_known_at.alias("outcome_known_at"),
        failure_known_at.alias("failure_known_at"),
    )


def _compute_historical_log_odds(attempts: DataFrame) -> DataFrame:
    """Compute failure log odds for each attempt's user and application, using only outcomes known at its launch."""
    events = attempts.selectExpr(
        "*",
        "stack(3, outcome_known_at, 'outcome', failure_known_at, 'failure', started_at, 'start') AS (moment, news)",
    ).filter("moment IS NOT NULL")
    app_events = events.withColumns(
        {"scope": F.lit("application"), "owner": F.concat_ws("_", *APPLICATION_KEY)}
    )
    user_events = events.filter(
        "user_name IS NOT NULL AND (news <> 'start' OR user_known_at <= moment)"
    ).withColumns(
        {
            "scope": F.lit("user"),
            "owner": F.col("user_name"),
            "moment": F.greatest("moment", "user_known_at"),
        }
    )
    # Timestamp ties are broken alphabetically, so 'start' sorts after 'failure' and 'outcome'.
    order_by = ["moment", "news", *ATTEMPT_KEY]
    running_totals = running(
        app_events.unionByName(user_events).select("scope", "owner", *order_by),
        ["scope", "owner"],
        order_by,
        sums={
            "outcomes": F.expr("int(news = 'outcome')"),
            "failures": F.expr("int(news = 'failure')"),
        },
    )
    return (
        running_totals.filter("news = 'start'")
        .groupBy(*ATTEMPT_KEY)
        .agg(
            *[
                F.sum(_rounded_log_odds(scope)).alias(f"{scope}_log_odds")
                for scope in ("user", "application")
            ]
        )
    )


def _rounded_log_odds(scope: str) -> Column:
    """Return smoothed log odds rounded to one decimal, which keeps feature cardinality low at any data volume."""
    odds = (F.col("failures") + _PRIOR_PSEUDOCOUNT) / (
        F.col("outcomes") - F.col("failures") + _PRIOR_PSEUDOCOUNT
    )
    return F.when(F.col("scope") == scope, F.round(F.log(odds), 1)).otherwise(0.0)


def _fit(train_df: DataFrame) -> PipelineModel:
    """Fit on distinct feature rows weighted by count. There are few, so use one sorted partition for determinism."""
    weighted_df = train_df.groupBy(
        *FEATURES, F.col("failed").cast("double").alias("label")
    ).count()
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(
            weightCol="count", family="binomial", regParam=0.01, maxIter=25, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(
        materialize(
            weighted_df.repartition(1).sortWithinPartitions(*weighted_df.columns)
        )
    )
