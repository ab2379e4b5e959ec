import math
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import pytest
from pyspark.sql import functions as F

from logtriage.llm.context_tree import with_subtree
from logtriage.llm.language_scores import language_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

TRAINING = [generate_text(seed, 15) for seed in range(6)] + EDGE_CASE_TEXTS
HELD_OUT = [generate_text(7, 15), "UNSEEN ßytes?", TRAINING[0].upper(), None]


def iter_bit_contexts(text: str | None, depth: int):
    """Yield (preceding bits of the byte, context, bit) for the text and its end marker. Context is most recent byte first."""
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[offset - depth : offset][::-1], int(
                bits[bit_index]
            )


def reference_ctw_log10(training_texts: list, depth: int):
    """Return a reference context-tree weighting scorer using exact block probabilities with and without each bit."""
    counts = defaultdict(Counter)
    children = defaultdict(set)
    for text in training_texts:
        for prefix, context, bit in iter_bit_contexts(text, depth):
            for length in range(depth + 1):
                counts[prefix, context[:length]][bit] += 1
                children[prefix, context[:length]].add(context[: length + 1])

    @cache
    def block_prob(prefix: str, node: bytes, extra: tuple | None = None) -> Fraction:
        bit_counts = counts[prefix, node] + Counter(extra[1:] if extra else ())
        odd_factorials = math.prod(
            math.prod(range(1, 2 * count, 2)) for count in bit_counts.values()
        )
        kt_estimate = Fraction(
            odd_factorials, 2 ** bit_counts.total() * math.factorial(bit_counts.total())
        )
        if len(node) == depth:
            return kt_estimate
        path = {extra[0][: len(node) + 1]} if extra else set()
        child_probs = [
            block_prob(prefix, child, extra if child in path else None)
            for child in children[prefix, node] | path
        ]
        return (kt_estimate + math.prod(child_probs)) / 2

    return lambda text: sum(
        math.log10(block_prob(prefix, b"", (context, bit)) / block_prob(prefix, b""))
        for prefix, context, bit in iter_bit_contexts(text, depth)
    )


@pytest.mark.parametrize("depth, broadcast_keys", [(2, 0), (4, 40), (6, 100_000)])
def test_unigram_and_ctw_scores_match_reference(spread_spark, depth, broadcast_keys):
    texts = TRAINING + HELD_OUT
    scored = language_scores(
        documents(spread_spark, texts),
        F.col("doc_id") < len(TRAINING),
        depth,
        broadcast_keys,
    )
    tokens = [[*(text or "").encode().lower().split(), "end"] for text in texts]
    counts = Counter(
        token for doc_tokens in tokens[: len(TRAINING)] for token in doc_tokens
    )
    log10_p = reference_ctw_log10(TRAINING, depth)
    rows = scored.orderBy("doc_id").collect()
    for row, text, doc_tokens in zip(rows, texts, tokens, strict=True):
        unigram_log10_p = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in doc_tokens
        )
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        assert (row.train_tokens, row.n_bytes) == (
            counts.total(),
            len((text or "").encode()),
        )
        assert (row.word_log10_p, row.log10_p) == pytest.approx(
            (unigram_log10_p, log10_p(text)), rel=1e-9
        )


@pytest.mark.parametrize("depth, subtree_grams", [(3, 1), (4, 5), (6, 2)])
def test_splitting_skewed_contexts_preserves_scores(spread_spark, depth, subtree_grams):
    texts = TRAINING + HELD_OUT
    docs = documents(spread_spark, texts)
    is_training = F.col("doc_id") < len(TRAINING)
    scores = collect_sorted_rows(
        language_scores(docs, is_training, depth, subtree_grams=subtree_grams),
        "doc_id",
        "log10_p",
    )
    assert [score for _, score in scores] == pytest.approx(
        list(map(reference_ctw_log10(TRAINING, depth), texts)), rel=1e-9
    )


def test_skewed_context_is_spread_across_partitions(spread_spark):
    ngrams = spread_spark.range(200_000).select(
        (F.col("id") * 83 + (0x6162 << 24)).alias("key")
    )
    subtrees = with_subtree(ngrams, depth=4, subtree_grams=1000)
    assert subtrees.groupBy("subtree").count().agg(F.max("count")).first()[0] <= 1000
    partition_sizes = (
        subtrees.repartitionByRange("subtree").groupBy(F.spark_partition_id()).count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 50_000


def test_long_held_out_text_has_fewer_bits_per_byte_than_its_reverse(spark):
    texts = [
        generate_text(1, 200_000),
        generate_text(2, 200_000),
        generate_text(2, 200_000)[::-1],
    ]
    _, forward_row, reversed_row = (
        language_scores(documents(spark, texts), F.col("doc_id") == 0)
        .orderBy("doc_id")
        .collect()
    )
    assert forward_row.n_tokens == 200_001
    assert forward_row.bits_per_byte < 2 < 4 < reversed_row.bits_per_byte


def test_handles_duplicate_rows_null_ids_and_empty_training_set(spark):
    docs = with_clashing_columns(
        documents(spark, ["a b", "a b", "c", "a b"], [1, 1, 1, None]),
        "key",
        "kept",
        "marked",
    )
    rows = language_scores(docs, F.col("doc_id") > 1, broadcast_keys=0).collect()
    assert sorted(row.n_tokens for row in rows) == [2, 3, 3, 3]
    for row in rows:
        assert (row.bits_per_byte, row.word_log10_p, row.is_training) == (
            pytest.approx(8),
            0,
            False,
        )


def test_empty_table(spark):
    assert language_scores(documents(spark, []), F.lit(True)).collect() == []
