"""Corpus queries with their production settings, exposed as functions of ``(spark, data_dir)``.

The data directory contains the Parquet tables ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``),
``labels`` (``doc_id``, ``quality``, ``toxic``) and ``embeddings`` (``vec_id``, ``embedding``). Rows flagged
``held_out`` are excluded from training, so models can be evaluated directly from the query output.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtriage.llm.collocations import mine_collocations
from logtriage.llm.exact_search import top_inner_products
from logtriage.llm.filter_audit import audit_filter_orders, evaluate_filters
from logtriage.llm.language_scores import language_scores
from logtriage.llm.line_dedup import dedup_lines
from logtriage.llm.mixing import MixtureConfig, mix_sources
from logtriage.llm.neighbours import build_index, nearest_neighbours
from logtriage.llm.personal_data import PII_KINDS, find_personal_data
from logtriage.llm.quality import fit_quality, score_quality
from logtriage.llm.simhash import near_duplicate_groups
from logtriage.llm.tokenizer import Tokenizer, load_tokenizer, round_trip
from logtriage.llm.toxicity import fit_toxicity, score_toxicity

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# The documents table has no domain column, so map its numbered sources to three domains.
_SOURCE_NUMBERS = {
    "web": range(0, 10),
    "books": range(10, 17),
    "academic": range(17, 20),
}
MIXTURE_CONFIG = MixtureConfig(
    domains={
        f"src{number}": domain
        for domain, numbers in _SOURCE_NUMBERS.items()
        for number in numbers
    },
    domain_weights={"web": 5, "books": 3, "academic": 2},
    lang_weights={"en": 3},
    max_epochs=2,
)

# Reject short, repetitive, uppercase-heavy or marked-up texts. The fifth filter, E, removes exact duplicates.
CLEANING_FILTERS = {
    "A": "size(words) < 50",
    "B": "100L * size(array_distinct(words)) < 65L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 5L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    return with_length(dedup_lines(read_table(spark, data_dir, "documents")))


def exact_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 matches by integer inner product for every 50th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, count=5, scale=256
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its toxic passages."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    )
    return scored.select(
        *_prediction_columns(F.col("toxicity.score"), TOXICITY_THRESHOLD),
        "toxicity.passages",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under context-tree weighting and under a unigram baseline."""
    return language_scores(
        read_table(spark, data_dir, "documents"), is_training=~_in_fold(2, of=7)
    ).selectExpr(
        "doc_id",
        "NOT is_training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "word_log10_p AS base_score",
        "log10_p AS score",
        "n_bytes",
        "bits_per_byte",
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    round_trip_col = round_trip(load_corpus_tokenizer(tokenizer_dir), packed=True)
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", round_trip_col.alias("trip")
    )
    return encoded.selectExpr(
        "doc_id",
        "length(trip.token_ids) DIV 4 AS n_tokens",
        "sha2(trip.token_ids, 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_quality(docs, read_training_labels(spark, data_dir, "quality"))
    )
    return scored.select(
        *_prediction_columns(F.col("quality_score"), QUALITY_THRESHOLD)
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus using the ``MIXTURE_CONFIG`` weights, with a token budget equal to the corpus size."""
    return mix_sources(read_table(spark, data_dir, "documents"), MIXTURE_CONFIG)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours of every 20th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter("vec_id % 20 = 0"), build_index(vectors, count=20)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus counts and a digest of the unobfuscated ones."""
    pii = find_personal_data(read_table(spark, data_dir, "documents"))
    return pii.selectExpr(
        "doc_id",
        "personal_data",
        "filter(personal_data, s -> NOT s.disguised) AS plain",
    ).select(
        "doc_id",
        *[
            F.expr(f"bigint(size(filter(plain, s -> s.kind = '{kind}'))) AS n_{kind}")
            for kind in PII_KINDS
        ],
        F.sha2(_listed("plain"), 256).alias("base_sha256"),
        _listed("personal_data").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source, what the five cleaning filters keep and remove at each step of every filter ordering."""
    outcomes = evaluate_filters(
        read_table(spark, data_dir, "documents"),
        CLEANING_FILTERS,
        "E",
        part=F.col("source"),
    )
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id")
    label_flags = labels.agg(
        F.expr("bool_or(quality = 1) AS good"), F.expr("bool_or(toxic = 1) AS toxic")
    )
    removal_metrics = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    return audit_filter_orders(
        outcomes.join(label_flags, "doc_id", "left"), removal_metrics
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most strongly associated bigrams and trigrams per language."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``label_col`` from ``labels`` as ``label``, excluding the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~_in_fold(0, of=5)).select(
        "doc_id", F.col(label_col).alias("label")
    )


def load_corpus_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual byte-level BPE tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return load_tokenizer(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def with_length(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current ``text``."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _prediction_columns(score: Column, threshold: float) -> list[Column]:
    predicted = (score >= threshold).cast("int").alias("predicted")
    return [
        F.col("doc_id"),
        _in_fold(0, of=5).alias("held_out"),
        score.alias("score"),
        predicted,
    ]


def _listed(spans_col: str) -> Column:
    return F.expr(
        f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
