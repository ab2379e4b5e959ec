import pytest

import corpus_pipeline
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text, with_clashing_columns
from tests.llm.oracles import build_tiktoken_encoding
from tests.support import frame, sort_rows, collect_sorted_rows

FOOTER = generate_text(999, 20)
COPY, NEAR_COPY, TWICE = 100, 101, 102


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write 60 labelled documents (every fourth is low quality, the rest share a footer) plus edge-case rows."""
    texts = {
        n: (
            f"{generate_text(n, 200)}\n{FOOTER}"
            if n % 4
            else generate_text(n, 200).upper().replace(" ", "!! ")
        )
        for n in range(60)
    }
    texts |= {
        COPY: texts[1],
        NEAR_COPY: generate_text(2, 200).replace(" ", "  ", 1),
        TWICE: generate_text(77, 200),
    }
    rows = [(doc_id, text, "en", "src0", len(text)) for doc_id, text in texts.items()]
    rows += [
        rows[-1],
        (None, generate_text(78, 200), "en", "src0", None),
        (103, None, None, None, None),
        (104, "", "", "", 0),
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = with_clashing_columns(
        frame(spark, rows, DOCUMENTS_SCHEMA), "label", "epoch", "doc", "token_ids"
    )
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    labels = frame(
        spark, [(n, int(n % 4 > 0)) for n in range(60)], "doc_id long, quality int"
    )
    labels.write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


def test_each_stage_consumes_previous_stage_output(spark, data_dir, monkeypatch):
    inputs = []

    def spy_on(stage):
        def run_stage(session, docs, corpus_dir):
            inputs.append(docs)
            return stage(session, docs, corpus_dir)

        return run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = corpus_pipeline.run(spark, data_dir).collect()
    assert all(docs.dtypes == inputs[0].dtypes[:5] for docs in inputs[1:])
    filtered, line_deduped, doc_deduped, mixed = [
        docs.filter("text <> ''").collect() for docs in inputs[1:]
    ]

    expected_ids = {n for n in range(60) if n % 4} | {TWICE, None}
    assert {row.doc_id for row in filtered} == expected_ids | {COPY, NEAR_COPY}
    assert {row.doc_id for row in line_deduped} == expected_ids | {NEAR_COPY}
    assert [row.doc_id for row in line_deduped if FOOTER in row.text] == [1]
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert {row.doc_id for row in doc_deduped} == expected_ids and len(
        doc_deduped
    ) == len(expected_ids)
    assert set(mixed) == set(doc_deduped)
    assert len(encoded) == len(mixed) and all(
        row.round_trips and row.n_tokens for row in encoded
    )


def test_each_stage_handles_empty_table(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, frame(spark, [], DOCUMENTS_SCHEMA), data_dir).collect() == []
        )


def test_removes_near_duplicate_after_line_dedup_strips_shared_lines(spark, tmp_path):
    lines = [generate_text(seed, 40) for seed in range(50)]
    texts = [
        "\n".join(lines),
        "\n".join([*lines[:-1], lines[-1] + " edited"]),
        generate_text(100, 50),
        generate_text(101, 50),
    ]
    rows = [
        (doc_id, text, "en", "src0", len(text))
        for doc_id, text in enumerate([*texts, f"{texts[3]} "])
    ]
    frame(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    # Simulate an earlier stage dropping document 3, so its near duplicate must be retained.
    filtered = frame(spark, rows, DOCUMENTS_SCHEMA).filter("doc_id <> 3")
    line_deduped = corpus_pipeline.remove_repeated_lines(spark, filtered, str(tmp_path))
    assert collect_sorted_rows(line_deduped.filter("doc_id = 1"), "text") == [
        (lines[-1] + " edited",)
    ]
    assert collect_sorted_rows(
        corpus_pipeline.remove_near_duplicates(spark, line_deduped, str(tmp_path)),
        "doc_id",
    ) == [(0,), (2,), (4,)]


def make_edge_case_rows() -> dict[str, tuple]:
    texts = {
        "null": None,
        "empty": "",
        "blank": " \t",
        "long": generate_text(1000, 150_000),
        "twice": generate_text(1001, 200),
    }
    rows = {
        name: (500 + n, text, "en", "src0", len(text or ""))
        for n, (name, text) in enumerate(texts.items())
    }
    rows |= {"null": (500, None, None, None, None), "again": rows["twice"]}
    same_id_text = generate_text(1002, 200)
    null_id_text = generate_text(1003, 200)
    return rows | {
        "tied": (504, same_id_text, "en", "src0", len(same_id_text)),
        "no id": (None, null_id_text, "en", "src0", len(null_id_text)),
    }


@pytest.fixture
def on_odd_rows(spark, data_dir):
    def run_stage(stage) -> list[tuple]:
        internal_columns = [
            "label",
            "lines",
            "runs",
            "doc",
            "fingerprint",
            "leaf",
            "epoch",
            "draw",
            "trip",
            "n_tokens",
        ]
        docs = with_clashing_columns(
            frame(spark, make_edge_case_rows().values(), DOCUMENTS_SCHEMA),
            *internal_columns,
        )
        return collect_sorted_rows(stage(spark, docs, data_dir))

    return run_stage


def edge_case_rows_except(*names: str) -> list[tuple]:
    return sort_rows(
        row for name, row in make_edge_case_rows().items() if name not in names
    )


def test_quality_stage_treats_null_and_blank_texts_consistently(on_odd_rows):
    filtered = on_odd_rows(corpus_pipeline.filter_quality)
    assert filtered in (
        edge_case_rows_except(),
        edge_case_rows_except("null", "empty", "blank"),
    )


def test_line_dedup_stage_preserves_edge_case_rows(on_odd_rows):
    assert on_odd_rows(corpus_pipeline.remove_repeated_lines) == edge_case_rows_except()


def test_near_duplicate_stage_deduplicates_identical_rows_and_blank_texts(on_odd_rows):
    assert on_odd_rows(corpus_pipeline.remove_near_duplicates) == edge_case_rows_except(
        "empty", "blank", "again"
    )


def test_mixing_stage_samples_single_source_once_and_drops_blank_texts(on_odd_rows):
    assert on_odd_rows(corpus_pipeline.mix) == edge_case_rows_except(
        "null", "empty", "blank"
    )


def test_tokenize_stage_encodes_all_edge_case_rows(on_odd_rows):
    encode = build_tiktoken_encoding().encode_ordinary
    encoded_rows = [
        (row, encode(row[1] or "")) for row in make_edge_case_rows().values()
    ]
    expected = sort_rows(
        (row[0], *row[2:4], len(token_ids), token_ids, True)
        for row, token_ids in encoded_rows
    )
    assert on_odd_rows(corpus_pipeline.tokenize) == expected
