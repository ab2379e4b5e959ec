"""From raw documents to token ids: filter by quality, drop repeated lines and near duplicates, mix, and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of the
previous stage. All but the last return the ``documents`` schema. Every stage drops extra columns regardless of their
names, processes long texts without truncation, and accepts empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from logtriage.distributed.checkpoints import materialize_as_table
from logtriage.llm.line_dedup import dedup_lines
from logtriage.llm.mixing import mix_sources
from logtriage.llm.quality import fit_quality, filter_by_quality
from logtriage.llm.queries import (
    QUALITY_THRESHOLD,
    MIXTURE_CONFIG,
    load_corpus_tokenizer,
    read_table,
    read_training_labels,
    with_length,
)
from logtriage.llm.simhash import drop_near_duplicates
from logtriage.llm.tokenizer import round_trip
from logtriage.session import create_session_builder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents in ``sf_dir`` and use it to filter ``docs``.

    Scores depend only on the text, so nulls in other columns pass through and duplicate rows are kept or dropped
    together. The threshold is inclusive. Null, empty and blank texts are all scored on the model's bias alone.
    """
    model = fit_quality(
        read_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir, "quality"),
    )
    return filter_by_quality(docs.select(*DOCUMENT_COLUMNS), model, QUALITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents that lose every line.

    Null, empty and blank texts are unchanged. Null ids sort first, and ties on id are broken by text hash. Duplicate
    rows are treated as one document and remain duplicated in the output.
    """
    deduplicated = dedup_lines(docs.select(*DOCUMENT_COLUMNS), drop_emptied=True)
    return with_length(deduplicated).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    The previous stage removes the lines that near duplicates share, so rows are compared on both their original text
    in ``sf_dir`` and their current text. Null, empty and blank texts form one group. Null ids sort last, and only one
    row is kept among duplicate rows or other ties on id.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), originals=read_table(spark, sf_dir, "documents")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents according to the mixture weights. A document sampled in two epochs appears twice.

    Documents are not truncated, so each language of a source can exceed its token budget by less than one document.
    ``mix_sources`` also returns exact token counts and the reading order. A null language or source forms its own
    group. Null, empty and blank texts are dropped. Duplicate rows tie in the sort order and are sampled together.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), MIXTURE_CONFIG).select(
        *DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as ``token_ids`` and check whether decoding them reproduces the text exactly.

    Null and empty texts produce no tokens, nulls in other columns pass through, and duplicate rows are preserved.
    Merges of equal rank are applied leftmost first.
    """
    return docs.withColumn("trip", round_trip(load_corpus_tokenizer())).selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(trip.token_ids)) AS n_tokens",
        "trip.token_ids",
        "trip.decoded = binary(nvl(text, '')) AS round_trips",
    )


STAGES = [
    ("quality_filter", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    run(
        create_session_builder("corpus-pipeline").getOrCreate(), args.data_dir
    ).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
