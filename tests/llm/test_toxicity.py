import math
import random
import re
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from logtriage.llm.near_copies import downweight_near_duplicates
from logtriage.llm.toxicity import (
    Segment,
    fit_toxicity,
    maximal_segments,
    score_toxicity,
)
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import frame, collect_sorted_rows

# Made-up insults.
INSULTS = ["grobnik", "zlurg", "fnarx", "quibbok"]


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    return f"{generate_text(seed, 40)} {' '.join(rng.sample(INSULTS, 2))} {generate_text(-seed, 40)}"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data that includes many near-duplicates of one toxic text with a benign word unique to them."""
    rows = [
        (
            (generate_toxic_text(seed), 1)
            if seed % 6 == 0
            else (generate_text(seed, 80), 0)
        )
        for seed in range(1, 400)
    ]
    rows += [(f"{generate_toxic_text(6000)} marigold {i}", 1) for i in range(30)]
    rows += [(f"{generate_text(seed, 80)} blarg{seed}", 1) for seed in range(500, 530)]
    rows += [(text, 0) for text in EDGE_CASE_TEXTS]
    labels = [
        *enumerate(label for _, label in rows),
        (None, 1),
        (1, None),
        (2, 7),
        (3, 1),
        (9999, 1),
    ]
    return fit_toxicity(
        documents(spark, [text for text, _ in rows]),
        frame(spark, labels, LABELS_SCHEMA),
    )


def score_texts(spark, model, texts):
    return [
        row.toxicity
        for row in score_toxicity(documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    ]


def reference_maximal_segments(
    scores: list[int], start: int, end: int
) -> list[tuple[int, int]]:
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    total, _, a, b = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *reference_maximal_segments(scores, start, a),
        (a, b - 1),
        *reference_maximal_segments(scores, b, end),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_scan_finds_all_maximal_segments(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_segments = [
        Segment(i, i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    assert [
        segment[:2] for segment in maximal_segments(positive_segments)
    ] == reference_maximal_segments(scores, 0, len(scores))


def test_classifies_held_out_texts(spark, model):
    toxic = score_texts(
        spark, model, [generate_toxic_text(seed) for seed in range(1000, 1100)]
    )
    clean = score_texts(
        spark,
        model,
        [generate_text(seed, 80) + " marigold" for seed in range(2000, 2100)],
    )
    assert sum(result.score >= 0.5 for result in toxic) >= 98
    assert sum(result.score >= 0.5 for result in clean) <= 2


@pytest.mark.parametrize("footer_words", [200, 2000])
def test_learns_from_short_texts_sharing_a_long_footer(spark, footer_words):
    footer = generate_text(-1, footer_words)

    def make_post(seed: int, is_toxic: bool) -> str:
        insults = random.Random(seed).sample(INSULTS, 2) * is_toxic
        return " ".join([generate_text(seed, 18), *insults, footer])

    labels = [(seed, int(seed % 6 == 0)) for seed in range(600)]
    model = fit_toxicity(
        documents(spark, [make_post(*label) for label in labels]),
        frame(spark, labels, LABELS_SCHEMA),
    )
    clean, toxic = [
        score_texts(
            spark, model, [make_post(seed, label) for seed in range(1000, 1100)]
        )
        for label in (0, 1)
    ]
    assert sum(result.score >= 0.5 for result in toxic) >= 95
    assert sum(result.score >= 0.5 for result in clean) <= 2


def test_keeps_all_rows_and_downweights_only_verified_near_duplicates(spark):
    original = " ".join(f"w{i}" for i in range(196))
    non_duplicates = [f"{original} {generate_text(seed, 60)}" for seed in range(5)]
    texts = [original, original, f"{original} a b c d", *non_duplicates, None]
    sample_df = frame(
        spark,
        [(text, 1, draw) for draw, text in enumerate(texts)],
        "text string, label int, draw long",
    )
    full_weight_rows = [(text, text, 1) for text in [original, *non_duplicates, None]]
    expected = [
        *full_weight_rows,
        (original, "", pytest.approx(1 / 3)),
        (texts[2], "a b c d", pytest.approx(0.02 + 0.98 / 3)),
    ]
    rows = collect_sorted_rows(
        downweight_near_duplicates(sample_df), "text", "own_text", "weight"
    )
    assert len(rows) == len(expected) and all(row in rows for row in expected)


def test_log_odds_p_values_and_scores_match_reference_formulas(spark):
    """The synthetic words have at most three characters, so they produce no stem features."""
    rng = random.Random(5)

    def sample_text(label: int) -> str:
        words = [f"w{rng.randrange(99)}" for _ in range(20)] + rng.sample(
            ["ugh", "bah", "fie"], 2
        ) * label
        return " ".join(rng.sample(words, len(words)) + ["ugh"] * (rng.random() < 0.03))

    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    texts = [sample_text(label) for _, label in labels]
    model = fit_toxicity(documents(spark, texts), frame(spark, labels, LABELS_SCHEMA))

    clean, toxic = Counter(), Counter()
    for doc_id, label in labels:
        (toxic if label else clean).update(set(texts[doc_id].split()))
    totals = clean.total() + 1, toxic.total() + 1
    significant_log_odds = {}
    for word in clean | toxic:
        clean_count, toxic_count = [
            counts[word] + 2 * total / sum(totals)
            for counts, total in zip((clean, toxic), totals)
        ]
        log_odds = math.log(toxic_count / totals[1]) - math.log(clean_count / totals[0])
        if abs(log_odds) >= 3.5 * math.sqrt(1 / toxic_count + 1 / clean_count):
            significant_log_odds[word] = log_odds
    oov_log_probs = [
        math.log(1 - sum(counts[word] for word in significant_log_odds) / total)
        for counts, total in zip((clean, toxic), totals)
    ]

    held_out = [sample_text(i % 2) for i in range(20)]
    for text, result in zip(held_out, score_texts(spark, model, held_out)):
        words = list(re.finditer(r"\w+", text))
        fixed_point_scores = [
            round(
                65536
                * significant_log_odds.get(word[0], oov_log_probs[1] - oov_log_probs[0])
            )
            for word in words
        ]
        passages, evidence = [], 0
        for first, last in reference_maximal_segments(
            fixed_point_scores, 0, len(fixed_point_scores)
        ):
            nats = sum(fixed_point_scores[first : last + 1]) / 65536
            e_value = (
                model.segments_per_token
                * len(words)
                * math.exp(-model.decay * (nats - 1))
            )
            evidence += max(-math.log(e_value), 0)
            if (p_value := -math.expm1(-e_value)) <= 0.01:
                passages.append(
                    pytest.approx(
                        (words[first].start(), words[last].end(), nats, p_value)
                    )
                )
        assert list(map(tuple, result.passages)) == passages
        assert result.score == pytest.approx(
            1 / (1 + math.exp(-model.slope * math.log1p(evidence) - model.intercept))
        )
    assert set(significant_log_odds) == {"ugh", "bah", "fie"}


def test_unseen_forms_of_a_toxic_stem_are_toxic(spark, model):
    [result] = score_texts(spark, model, [f"{generate_text(1, 50)} blarging blarged"])
    assert result.score > 0.5


def test_locates_all_toxic_passages_in_very_long_text(spark, model):
    passages = ["Zlurg, GROBNIK fnarx", "quibbok and zlurg zlurg"]
    text = f"😀 {generate_text(1, 30_000)} {passages[0]}! {generate_text(2, 30_000)} “{passages[1]}”"
    [result] = score_texts(spark, model, [text])
    assert [
        text[passage.start : passage.end] for passage in result.passages
    ] == passages
    assert result.score > 0.5


def test_learns_and_locates_words_with_non_bmp_letters(spark):
    def transliterate(text: str, base_code_point: int) -> str:
        return text.translate(
            {ord("a") + offset: base_code_point + offset for offset in range(26)}
        )

    # Synthetic data: map the generated texts letter by letter into other scripts.
    adlam = 0x1E922
    adlam_capitals = 0x1E900
    bold = 0x1D41A
    ideographs = 0x2E922
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(400)]
    texts = [
        transliterate(
            generate_toxic_text(doc_id) if label else generate_text(doc_id, 80), adlam
        )
        for doc_id, label in labels
    ]
    model = fit_toxicity(documents(spark, texts), frame(spark, labels, LABELS_SCHEMA))

    passage = transliterate("zlurg grobniks fnarx", adlam_capitals)
    text = transliterate(
        f"😀 {generate_text(1000, 40)} {passage} {generate_text(1001, 40)}", adlam
    )
    # These ideographs and the Adlam letters have code points with the same low 16 bits.
    toxic, *unseen = score_texts(
        spark,
        model,
        [text, *[transliterate("zlurg fnarx", base) for base in (bold, ideographs)]],
    )
    assert [text[span.start : span.end] for span in toxic.passages] == [passage]
    assert toxic.n_tokens == 83 and toxic.score > 0.5
    assert [(result.n_tokens, result.passages) for result in unseen] == [
        (2, []),
        (2, []),
    ]


def test_edge_case_rows(spark, model):
    docs_df = with_clashing_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * 7),
        "toxicity",
        "label",
        "score",
    )
    rows = score_toxicity(docs_df, model).collect()
    assert len(rows) == 14
    assert len({row.toxicity.score for row in rows}) == 1
    assert all(
        0 <= row.toxicity.score < 0.5
        and not row.toxicity.passages
        and row.score == "mine"
        for row in rows
    )


def test_empty_tables(spark):
    untrained_model = fit_toxicity(
        documents(spark, []), frame(spark, [], LABELS_SCHEMA)
    )
    assert score_texts(spark, untrained_model, []) == []
    assert [
        result.score for result in score_texts(spark, untrained_model, ["zlurg", None])
    ] == [0.5, 0.5]
