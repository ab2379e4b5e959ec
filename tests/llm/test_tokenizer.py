import random
import unicodedata

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logtriage.llm.queries import load_corpus_tokenizer
from logtriage.llm.tokenizer import Tokenizer, decode_ids, encode_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.llm.oracles import build_tiktoken_encoding


@pytest.fixture(scope="module")
def tokenizer():
    return load_corpus_tokenizer()


@pytest.fixture(scope="module")
def library():
    return build_tiktoken_encoding()


@settings(deadline=None)
@given(st.lists(st.text() | st.text("ab 's\n\t1é"), min_size=1, max_size=5))
def test_encode_matches_tiktoken_for_arbitrary_text(tokenizer, library, texts):
    assert tokenizer.encode([text.encode() for text in texts]).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


def test_pretokenization_matches_tiktoken_across_code_points(tokenizer, library):
    characters = [
        c for c in map(chr, range(0x34000)) if unicodedata.category(c) != "Cs"
    ]
    texts = [
        "".join(f"{c}'s {c}0" for c in characters[i : i + 100])
        for i in range(0, len(characters), 100)
    ]
    actual = tokenizer.encode([text.encode() for text in texts]).to_pylist()
    assert [
        hex(ord(text[0]))
        for text, ids in zip(texts, actual)
        if ids != library.encode_ordinary(text)
    ] == []


@pytest.mark.parametrize("seed", range(40))
def test_join_matches_tiktoken_for_random_merge_ranks(seed):
    """With random ranks over a two-letter alphabet, a change at a chunk boundary can cascade across many tokens."""
    rng = random.Random(seed)
    merged_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)}
    )
    rng.shuffle(merged_tokens)
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    texts = [
        "".join(rng.choices(["a", "b", "ab" * 9, "a" * 17], k=rng.randint(1, 40)))
        for _ in range(30)
    ]
    actual = Tokenizer(ranks, leaf_bytes=1 + seed % 5).encode(
        [text.encode() for text in texts]
    )
    assert actual.to_pylist() == list(
        map(build_tiktoken_encoding(ranks).encode_ordinary, texts)
    )


def test_join_is_associative_with_empty_list_as_identity(tokenizer):
    a, b, c = tokenizer.encode([b"internat", b"ional", b"isation"]).to_pylist()
    assert tokenizer.join(tokenizer.join(a, b), c) == tokenizer.join(
        a, tokenizer.join(b, c)
    )
    assert tokenizer.join([], a) == a == tokenizer.join(a, [])


def test_join_matches_whole_word_encoding_at_every_split(tokenizer, library):
    word = "donaudampfschifffahrtsgesellschaft"
    for split_index in range(len(word) + 1):
        left, right = tokenizer.encode(
            [word[:split_index].encode(), word[split_index:].encode()]
        ).to_pylist()
        assert tokenizer.join(left, right) == library.encode_ordinary(word)


def test_round_trip_of_edge_case_and_very_long_texts(spark, tokenizer, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        generate_text(1, 100_000),
        "a" * 100_001,
        " " * 5000 + "x",
    ]
    docs_df = with_clashing_columns(
        documents(spark, texts, [None, 1] * 9), "token_ids", "decoded"
    )
    rows = decode_ids(encode_texts(docs_df, tokenizer), tokenizer).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_empty_table(spark, tokenizer):
    assert (
        decode_ids(encode_texts(documents(spark, []), tokenizer), tokenizer).collect()
        == []
    )


def test_rejects_unknown_ids_and_incomplete_vocabularies(tokenizer):
    with pytest.raises(IndexError):
        tokenizer.decode(pa.array([10**6]))
    with pytest.raises(ValueError):
        Tokenizer({b"a": 0})
