"""Tests for chat templates and conversation trees. All conversations are synthetic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from logtriage.llm.chat_template import ChatTemplate
from logtriage.llm.chat_trees import (
    build_attention_mask,
    build_conversation_trees,
    read_conversations,
)
from logtriage.llm.queries import load_corpus_tokenizer
from logtriage.llm.tokenizer import Tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tests.llm.oracles import build_tiktoken_encoding
from tests.support import frame, collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
BYTE_TOKENIZER = Tokenizer({bytes([value]): value for value in range(256)})
FRAGMENTS = [*"\\#:< \né", "### ", "</turn>", "</", "turn>", "<|s|>", "[[", "]>"]

delimiter_like_texts = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def generate_branching_conversations(count: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(count)
    texts = ["Hello there.", "", r"\### Assistant: </turn> ok", generate_text(1, 12)]
    return {
        conv_id: [
            (["user", "assistant"][turn % 2], rng.choice(texts[: 2 + turn]))
            for turn in range(rng.randint(1, 6))
        ]
        for conv_id in range(count)
    }


def as_rows(conversations: dict) -> list[tuple]:
    return [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


@given(
    st.lists(st.tuples(delimiter_like_texts, delimiter_like_texts)),
    st.sampled_from([TEMPLATE, ChatTemplate("[[", "]>", "<|s|>")]),
)
def test_escapes_delimiters_in_roles_and_text(turns, template):
    formatted = "".join(
        template.header(role) + template.escape(text) + template.closing
        for role, text in turns
    )
    assert template.turns(formatted) == turns
    assert not any(
        delimiter in template.escape(text)
        for _, text in turns
        for delimiter in (template.opening, template.closing)
    )


@pytest.mark.parametrize(
    "marks",
    [{"opening": "#"}, {"closing": "\\n"}, {"closing": "--"}, {"separator": "\n>\n"}],
)
def test_rejects_ambiguous_templates(marks):
    with pytest.raises(ValueError):
        ChatTemplate(**marks)


def test_tree_paths_match_individually_tokenized_conversations(spread_spark):
    conversations = generate_branching_conversations(150)
    encode = build_tiktoken_encoding().encode_ordinary
    trees = build_conversation_trees(
        frame(spread_spark, as_rows(conversations), TURNS_SCHEMA),
        load_corpus_tokenizer(),
        max_tokens=400,
    )
    packed_conv_ids = []
    for tree in trees.collect():
        expected_weights, prefixes = Counter(), set()
        for conv_id, last_node in tree.conversations:
            turns, node = conversations[conv_id], tree.nodes[last_node]
            expected_tokens = [
                (token, role == "assistant" and segment_index == 1)
                for role, text in turns
                for segment_index, segment in enumerate(
                    [f"### {role}: ", TEMPLATE.escape(text), "</turn>"]
                )
                for token in encode(segment)
            ]
            visible_indices = [
                i
                for span in [*node.ancestors, node]
                for i in range(span.start, span.end)
            ]
            assert [tree.token_ids[i] for i in visible_indices] == [
                token for token, _ in expected_tokens
            ]
            assert [tree.position_ids[i] for i in visible_indices] == list(
                range(len(expected_tokens))
            )
            expected_weights.update(
                i
                for i, (_, is_target) in zip(visible_indices, expected_tokens)
                if is_target
            )
            prefixes.update(tuple(turns[: depth + 1]) for depth in range(len(turns)))
            packed_conv_ids.append(conv_id)
        assert tree.loss_weights == [
            expected_weights[i] for i in range(len(tree.token_ids))
        ]
        assert len(tree.nodes) == len(prefixes) and len(tree.token_ids) <= 400
        assert [0] + [node.end for node in tree.nodes] == [
            node.start for node in tree.nodes
        ] + [len(tree.token_ids)]
    assert sorted(packed_conv_ids) == list(conversations)


def compute_attention_loss(
    token_ids: list[int], position_ids: list[int], weights: list[int], mask: np.ndarray
) -> float:
    """Return the weighted next-token loss of a two-layer attention model with fixed random parameters."""
    rng = np.random.default_rng(0)
    token_embeddings, position_embeddings, layers = (
        rng.normal(size=shape) / 2 for shape in [(256, 8), (1000, 8), (2, 3, 8, 8)]
    )
    hidden = token_embeddings[token_ids] + position_embeddings[position_ids]
    for query, key, value in layers:
        attention = np.exp(np.tanh(hidden @ query @ (hidden @ key).T)) * mask
        hidden = (
            hidden + attention / attention.sum(axis=1, keepdims=True) @ hidden @ value
        )
    logits = hidden[:-1] @ token_embeddings.T
    losses = (
        np.logaddexp.reduce(logits, axis=1)
        - logits[np.arange(len(logits)), token_ids[1:]]
    )
    return losses @ weights[1:]


def test_tree_loss_matches_unpacked_conversation_loss(spark):
    conversations = generate_branching_conversations(30)
    trees = build_conversation_trees(
        frame(spark, as_rows(conversations), TURNS_SCHEMA), BYTE_TOKENIZER
    ).collect()
    unpacked_loss, unpacked_token_count = 0.0, 0
    for turns in conversations.values():
        ids, weights = [], []
        for role, text in turns:
            for segment_index, segment in enumerate(
                [TEMPLATE.header(role), TEMPLATE.escape(text), TEMPLATE.closing]
            ):
                ids += segment.encode()
                weights += [int(role == "assistant" and segment_index == 1)] * len(
                    segment.encode()
                )
        unpacked_loss += compute_attention_loss(
            ids, list(range(len(ids))), weights, np.tri(len(ids))
        )
        unpacked_token_count += len(ids)
    losses = [
        compute_attention_loss(
            t.token_ids, t.position_ids, t.loss_weights, build_attention_mask(t.nodes)
        )
        for t in trees
    ]
    assert sum(losses) == pytest.approx(unpacked_loss, rel=1e-9)
    assert sum(len(tree.token_ids) for tree in trees) < 0.9 * unpacked_token_count


def test_tree_layout_is_depth_first(spark):
    conversations = {
        1: ["q", "a", "x"],
        2: ["q", "a"],
        3: ["q", "a"],
        4: ["q", "a", "y"],
    }
    turns = {
        conv_id: list(zip("uau", texts)) for conv_id, texts in conversations.items()
    }
    template = ChatTemplate("<<", ":>", "/>", learned_roles=("a",))
    [tree] = build_conversation_trees(
        frame(spark, as_rows(turns), TURNS_SCHEMA), BYTE_TOKENIZER, template
    ).collect()
    assert bytes(tree.token_ids) in (
        b"<<u:>q/><<a:>a/><<u:>x/><<u:>y/>",
        b"<<u:>q/><<a:>a/><<u:>y/><<u:>x/>",
    )
    assert tree.position_ids == [*range(24), *range(16, 24)]
    assert {i: weight for i, weight in enumerate(tree.loss_weights) if weight} == {
        13: 4
    }
    assert [list(map(tuple, node.ancestors)) for node in tree.nodes] == [
        [],
        [(0, 8)],
        [(0, 16)],
        [(0, 16)],
    ]
    assert (tree.tree_id, [last_node for _, last_node in tree.conversations]) == (
        2,
        [1, 1, 2, 3],
    )


def test_shared_prefix_splits_into_bounded_trees_regardless_of_partitioning(
    spark, spread_spark
):
    conversations = {
        n: [("system", "Be brief."), ("user", f"Why {n % 10}?"), ("assistant", "")]
        for n in range(1000)
    }
    layouts = [
        collect_sorted_rows(
            build_conversation_trees(
                frame(session, rows, TURNS_SCHEMA), BYTE_TOKENIZER, max_conversations=50
            )
        )
        for session, rows in (
            (spark, as_rows(conversations)),
            (spread_spark, as_rows(conversations)[::-1]),
        )
    ]
    assert layouts[0] == layouts[1]
    assert [(len(nodes), len(members)) for *_, nodes, members in layouts[0]] == [
        (3, 50)
    ] * 20


def test_edge_case_rows_round_trip(spread_spark):
    rows = [(1, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2, None, "user", "last"),
        (2, 0, "user", "b"),
        (2, 0, None, "c"),
        *[(2, 0, "user", "a")] * 2,
    ]
    rows += [
        (None, 1, "assistant", "no"),
        (None, 0, "a: b", "id"),
        (3, 0, "assistant", generate_text(3, 100_000)),
    ]
    rows += [(conv_id, i, "user", "again") for conv_id in (4, 5) for i in range(3000)]
    turns = with_clashing_columns(
        frame(spread_spark, rows, TURNS_SCHEMA), "bundle", "place", "path", "token_ids"
    )
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))
    actual = read_conversations(
        build_conversation_trees(turns, BYTE_TOKENIZER), BYTE_TOKENIZER
    ).collect()
    assert len(actual) == len(expected)
    for row in actual:
        assert list(map(tuple, row.turns)) == expected[row.conv_id]
        assert row.loss_text == "".join(
            text for role, text in expected[row.conv_id] if role == "assistant"
        )


def test_empty_table(spark):
    assert (
        read_conversations(
            build_conversation_trees(frame(spark, [], TURNS_SCHEMA), BYTE_TOKENIZER),
            BYTE_TOKENIZER,
        ).collect()
        == []
    )
