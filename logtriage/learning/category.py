"""Error category classifier trained on manually labeled attempts.

The model is naive Bayes over hashed terms: it trains in a single pass, has a fixed size regardless of data volume, and
is deterministic. Each term is prefixed with the rule that fired, so the model learns when to override each rule.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize
from logtriage.keys import ATTEMPT_KEY
from logtriage.learning.features import FailureFeatures, with_train_test_split
from logtriage.operators.rules import Category
from logtriage.sources.sinks import write_table

MODEL_FOLDER = "category_model"

_TERM_BUCKETS = 2**13
_SMOOTHING = 0.1


def train_category_model(
    failures: FailureFeatures, labels: DataFrame, output_dir: str
) -> DataFrame:
    """Fit on the train subset, save the model, and score every attempt with the reloaded model.

    Writes ``category_model``, ``category_predictions`` and ``category_quality`` (model vs. rule accuracy on the test
    subset) to ``output_dir``. If the train subset is empty, every prediction is "unknown".
    """
    examples = materialize(with_train_test_split(with_terms(failures), labels))
    train_df = examples.filter("subset = 'train'")
    known_labels = train_df.agg(F.sort_array(F.collect_set("label"))).first()[0]
    if known_labels:
        model_path = f"{output_dir}/{MODEL_FOLDER}"
        _fit(train_df, known_labels).write().overwrite().save(model_path)
        scored_df = predict_categories(PipelineModel.load(model_path), examples)
    else:
        scored_df = examples.withColumn(
            "predicted_category", F.lit(int(Category.UNKNOWN))
        )
    predictions = scored_df.select(
        *ATTEMPT_KEY, "subset", "label", "predicted_category", "category"
    )
    saved_predictions = write_table(predictions, output_dir, "category_predictions")
    write_table(
        _evaluate_predictions(saved_predictions), output_dir, "category_quality"
    )
    return saved_predictions.drop("category")


def with_terms(failures: FailureFeatures) -> DataFrame:
    """Return attempts with the model input column ``terms``. Templates are hashed into buckets to bound row size."""
    bucket = F.concat(
        F.lit("template "), F.pmod(F.xxhash64("template"), F.lit(_TERM_BUCKETS))
    )
    buckets_df = failures.templates.groupBy(*ATTEMPT_KEY).agg(
        F.collect_set(bucket).alias("logged")
    )
    raw_terms_sql = "concat(array('fired'), traits, coalesce(logged, array()))"
    terms = F.expr(
        f"transform({raw_terms_sql}, term -> concat('rule ', rule_no, ' ', term))"
    )
    return failures.attempts.join(buckets_df, ATTEMPT_KEY, "left").select(
        *ATTEMPT_KEY, "category", terms.alias("terms")
    )


def predict_categories(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to the output of ``with_terms``."""
    return model.transform(examples).select(
        *examples.columns, F.col("predicted_category").cast("int")
    )


def _fit(train_df: DataFrame, known_labels: list[int]) -> PipelineModel:
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_TERM_BUCKETS,
            binary=True,
        ),
        NaiveBayes(labelCol="label_index", smoothing=_SMOOTHING),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=list(map(str, known_labels)),
        ),
    ]
    indexed_df = train_df.withColumn(
        "label_index", F.array_position(F.lit(known_labels), F.col("label")) - 1
    )
    return Pipeline(stages=stages).fit(indexed_df)


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.agg(
        F.expr("count_if(subset = 'train') AS train_rows"),
        F.expr("count_if(subset = 'test') AS test_rows"),
        F.expr(
            "avg(int(predicted_category = label)) FILTER (WHERE subset = 'test') AS model_accuracy"
        ),
        F.expr(
            "avg(int(category = label)) FILTER (WHERE subset = 'test') AS rule_accuracy"
        ),
    )
