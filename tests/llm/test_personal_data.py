"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logtriage.llm.deobfuscation import build_default_transducers
from logtriage.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    find_pii_spans,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.llm.oracles import reference_pii_spans

TRANSDUCERS = build_default_transducers()
FRAGMENTS = [
    *"@.-_+ (aé1",
    "a@b.c",
    "25",
    "256.",
    "0.",
    "4111 1111",
    "4242424242424242",
    "+1555010",
    " at ",
    " dot ",
]
OBFUSCATIONS = [
    "one ",
    "plus ",
    "[at]",
    "\u200b",
    "２",
    "㎒",
    "&#64;",
    "&#1;",
    "&#xD800;",
    "%2E",
    "O",
    "l",
]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS + OBFUSCATIONS), max_size=25).map("".join))
def test_unobfuscated_spans_match_reference_patterns(text):
    spans = find_pii_spans(text, TRANSDUCERS)
    assert {span[:3] for span in spans if not span.disguised} == reference_pii_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    "kind, disguise",
    [
        ("email", "ana [at] example [dot] org"),
        ("email", "ana(AT)example.org"),
        ("email", "ana dot li at mail dot example dot org"),
        ("email", "ana.81 at example.org"),
        ("email", "ana AT example.org"),
        ("email", "jane at gmail.example"),
        (
            "card",
            "four one one one, one one one one,  one one one one  one one one one",
        ),
        ("email", "ana @ example . org"),
        ("email", "ana_at_example_dot_org"),
        ("email", "аnа＠ехаmple．org"),
        ("email", "ana [аt] exam\u200bple.org"),
        ("email", "&#97;na&#x40;example&period;org"),
        ("email", "ana%40example.org"),
        ("ip", "l92.O.2.I7"),
        ("card", "4l1l 1111 lll1 1111"),
        ("phone", "%2B1 555 O1O 1234"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot 17"),
        ("ip", "١٩٢.٠.٢.١٧"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "four triple one 1111-1111 double one one One"),
        ("phone", "plus one five five five oh one zero one two three four"),
        ("phone", "+1 (five five five) 010-one-two-three-four"),
    ],
)
def test_obfuscated_spans_map_to_original_offsets(kind, disguise):
    text = f"😀 one ﬁne\u00ad day [dot] é, {disguise}, and\u200b two more"
    [span] = find_pii_spans(text, TRANSDUCERS)
    assert (span.kind, text[span.start : span.end], span.disguised) == (
        kind,
        disguise,
        True,
    )


@pytest.mark.parametrize(
    "text",
    [
        "look at example.org",
        "contact us at example.org",
        "sold @ 4.50",
        "one or two at the dot. Then",
        "someone stone 4111111111111112",
        "привет, мир",
        "Ill.lo.I.O and 50%40 &#0; &#9999999;",
    ],
)
def test_no_false_positives_in_ordinary_text(text):
    assert find_pii_spans(text, TRANSDUCERS) == []


@pytest.mark.parametrize(
    "text",
    ["at one 192.0.2.1", "mail7 at jo.li@example.org", "x [at] y, jo@example.org dot"],
)
def test_words_adjacent_to_unobfuscated_pii_add_no_spans(text):
    assert [span.disguised for span in find_pii_spans(text, TRANSDUCERS)] == [False]


def test_handles_edge_case_and_very_long_rows(spark):
    fragments = ("a", "1", "a@", "1 ", "+1", "999.", " ", "[", "a at ", "one ")
    backtracking_inputs = [fragment * 200_000 for fragment in fragments]
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"{text}; jo@example.org" for text in backtracking_inputs],
    ]
    docs = with_clashing_columns(
        documents(spark, texts, [None, 1] * 9), "personal_data"
    )
    rows = (
        find_personal_data(docs).selectExpr("length(text)", "personal_data").collect()
    )
    assert len(rows) == len(texts)
    for length, spans in rows:
        assert list(map(tuple, spans)) == (
            [("email", length - 14, length, False)] if (length or 0) > 100 else []
        )


def test_redaction_covers_overlapping_spans(spark):
    docs = documents(spark, ["é jоe@example.org or 192 dot 0 dot 2 dot 1.", None])
    assert [row.text for row in redact_personal_data(docs).collect()] == [
        "é [EMAIL] or [IP].",
        "",
    ]


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
