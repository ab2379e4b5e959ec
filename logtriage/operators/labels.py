"""Category labels manually assigned to failed attempts by support staff."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtriage.formats import ATTEMPT_ID
from logtriage.functions.forms import LineForm, extract
from logtriage.keys import ATTEMPT_KEY
from logtriage.operators.rules import Category


def attempt_labels(triage_labels: DataFrame) -> DataFrame:
    """Return the latest ``label`` per attempt, ignoring rows with a malformed attempt ID or an invalid category."""
    raw_id = F.col("attempt_id")
    candidate_labels = triage_labels.filter(
        F.col("category").isin(*map(int, Category)) & ~raw_id.contains("\r")
    )
    valid_labels = extract(
        candidate_labels,
        raw_id,
        LineForm(ATTEMPT_ID),
        ["label_id", "labeled_at", "category"],
    )
    return valid_labels.groupBy(*ATTEMPT_KEY).agg(
        F.max_by("category", F.struct("labeled_at", "label_id")).alias("label")
    )
