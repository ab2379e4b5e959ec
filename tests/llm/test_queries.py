"""Test the corpus queries against the generated tables."""

import hashlib
import zlib
from collections import Counter
from importlib.resources import files

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logtriage.llm import queries
from tests.llm.oracles import (
    reference_token_budgets,
    group_docs_by_leaf,
    build_tiktoken_encoding,
    reference_pii_spans,
    reference_samples,
    simhash,
)
from tests.support import assert_matches, collect_sorted_rows


@pytest.fixture(scope="module")
def data_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


def run_reference_sql(
    name: str, data_dir: str, **extra_tables: pa.Table
) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "labels"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    for table, rows in extra_tables.items():
        connection.register(table, rows)
    return connection.sql(files("logtriage.llm").joinpath(f"{name}.sql").read_text())


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_exact_top_matches(spark, data_dir):
    assert_matches(
        queries.exact_top_matches(spark, data_dir),
        run_reference_sql("exact_top_matches", data_dir),
    )


def test_filter_interactions(spark, data_dir):
    assert_matches(
        queries.filter_interactions(spark, data_dir),
        run_reference_sql("filter_interactions", data_dir),
    )


def test_top_collocations(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    assert_matches(
        queries.top_collocations(spark, data_dir),
        run_reference_sql("top_collocations", data_dir),
    )


def test_deduplicated_lines(spark, data_dir, texts):
    seen, expected = set(), []
    for doc_id in sorted(texts):
        lines = texts[doc_id].split("\n")
        expected.append(
            [
                line
                for line in lines
                if line.encode().strip() and not (line in seen or seen.add(line))
            ]
        )
    rows = collect_sorted_rows(
        queries.deduplicated_lines(spark, data_dir), "doc_id", "text", "n_chars"
    )
    assert [
        [line for line in text.split("\n") if line.encode().strip()]
        for _, text, _ in rows
    ] == expected
    assert all(n_chars == len(text) for _, text, n_chars in rows)


def test_source_mixture(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    rows = queries.source_mixture(spark, data_dir).collect()
    tokens_by_leaf = Counter()
    for row in rows:
        tokens_by_leaf[row.domain, row.lang, row.source] += row.budgeted_tokens
    leaves = group_docs_by_leaf(docs, queries.MIXTURE_CONFIG)
    # Each of the three levels rounds to whole tokens.
    assert dict(tokens_by_leaf) == pytest.approx(
        reference_token_budgets(leaves, queries.MIXTURE_CONFIG), abs=3
    )
    expected = [
        sample
        for leaf in leaves
        for sample in reference_samples(
            leaves[leaf], tokens_by_leaf[leaf], queries.MIXTURE_CONFIG.seed
        )
    ]
    assert sorted(
        (row.doc_id, row.epoch, row.draw, row.budgeted_tokens) for row in rows
    ) == sorted(expected)


def test_word_frequency_scores(spark, data_dir, texts):
    folds = pa.table(
        {
            "doc_id": list(texts),
            "held_out": [assign_fold(doc_id, 7) == 2 for doc_id in texts],
        }
    )
    expected = run_reference_sql("word_frequency_scores", data_dir, folds=folds)
    assert_matches(
        queries.language_model_scores(spark, data_dir).select(expected.columns),
        expected,
    )


def test_token_digests(spark, data_dir, texts):
    encoding = build_tiktoken_encoding()
    token_ids = {
        doc_id: np.array(encoding.encode_ordinary(text), "<u4")
        for doc_id, text in texts.items()
    }
    assert collect_sorted_rows(queries.token_round_trips(spark, data_dir)) == [
        (
            doc_id,
            len(token_ids[doc_id]),
            digest(token_ids[doc_id].tobytes()),
            digest(texts[doc_id].encode()),
        )
        for doc_id in sorted(texts)
    ]


def test_unobfuscated_pii_counts_and_digests_match_reference(spark, data_dir, texts):
    kinds = ["email", "ip", "card", "phone"]
    rows = collect_sorted_rows(queries.personal_data_spans(spark, data_dir))
    assert len(rows) == len(texts)
    for doc_id, *counts, base_digest, spans in rows:
        expected_spans = sorted(
            reference_pii_spans(texts[doc_id]),
            key=lambda span: (span[1], kinds.index(span[0])),
        )
        serialized_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in expected_spans
        ]
        assert counts == [
            sum(span[0] == kind for span in expected_spans) for kind in kinds
        ]
        assert base_digest == digest(",".join(serialized_spans).encode())
        assert set(serialized_spans) <= set(spans.split(","))


def test_fingerprints_are_unsigned_hex_and_duplicates_share_a_group(
    spark, data_dir, texts
):
    rows = collect_sorted_rows(queries.near_duplicates(spark, data_dir))
    assert [row[1] for row in rows[:200]] == [
        f"{simhash(texts[row[0]]):016x}" for row in rows[:200]
    ]
    assert (
        len({(texts[doc_id], group) for doc_id, _, group in rows})
        == len(set(texts.values()))
        < len(rows)
    )


@pytest.mark.parametrize(
    "query, label, judged",
    [
        (queries.quality_scores, "quality", "TRUE"),
        # Low-quality documents can be labelled toxic even when no toxic words remain in the text.
        (queries.toxicity_scores, "toxic", "quality = 1"),
    ],
)
def test_held_out_recall_for_both_classes(spark, test_data, query, label, judged):
    data_dir = str(test_data / "sf0.1")
    scored = (
        query(spark, data_dir)
        .join(queries.read_table(spark, data_dir, "labels").filter(judged), "doc_id")
        .collect()
    )
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in scored)
    for value in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == value
                    for row in scored
                    if row.held_out and row[label] == value
                ]
            )
            >= 0.97
        )


def test_training_labels_exclude_held_out_fold(spark, data_dir):
    ids = [
        doc_id
        for doc_id, _ in queries.read_training_labels(
            spark, data_dir, "toxic"
        ).collect()
    ]
    assert ids and all(assign_fold(doc_id, 5) for doc_id in ids)


def test_recall_of_approximate_neighbours(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    points = np.stack(table["embedding"].to_numpy()).astype(float)
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (ids[row], ids[neighbour])
        for row in np.flatnonzero(ids % 20 == 0)
        for neighbour in np.argsort(-scores[row])[:20]
    }
    actual = set(
        collect_sorted_rows(
            queries.approximate_neighbours(spark, data_dir), "query_id", "vec_id"
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
