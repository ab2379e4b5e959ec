"""Simple, unoptimized reference implementations of selected operators."""

import base64
import os
import re
import struct
from collections import defaultdict
from itertools import count
from pathlib import Path

import tiktoken
import xxhash

from logtriage.llm.mixing import MixtureConfig
from logtriage.llm.queries import RANK_FILE
from logtriage.llm.tokenizer import SPLIT_PATTERN


def build_tiktoken_encoding(ranks: dict[bytes, int] | None = None) -> tiktoken.Encoding:
    if ranks is None:
        lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_pii_spans(text: str) -> set[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def luhn_checksum(value: str) -> int:
        return (
            sum(
                int(d)
                for i, digit in enumerate(extract_digits(value)[::-1])
                for d in str(digit * (1 + i % 2))
            )
            % 10
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and luhn_checksum(value) == 0,
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    return {
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    }


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def group_docs_by_leaf(
    docs: list[dict], config: MixtureConfig
) -> dict[tuple, list[tuple]]:
    """Group non-empty documents by (domain, language, source) as (id, text, token count) tuples."""
    leaves = defaultdict(list)
    for doc in docs:
        if num_tokens := len((doc["text"] or "").encode().split()):
            domain = config.domains.get(doc["source"], config.other_domain)
            leaves[domain, doc["lang"], doc["source"]].append(
                (doc["doc_id"], doc["text"], num_tokens)
            )
    return leaves


def reference_token_budgets(
    leaves: dict[tuple, list[tuple]], config: MixtureConfig
) -> dict[tuple, float]:
    """Allocate the corpus token count by weight, capping each child at its capacity and redistributing the excess."""

    def count_tokens(node: tuple) -> int:
        return sum(
            size
            for leaf, docs in leaves.items()
            if leaf[: len(node)] == node
            for *_, size in docs
        )

    def allocate(node: tuple, budget: float) -> dict[tuple, float]:
        if len(node) == 3:
            return {node: budget}
        weights = config.weights(["domain", "lang", "source"][len(node)])
        children = {
            leaf[: len(node) + 1] for leaf in leaves if leaf[: len(node)] == node
        }
        shares = {}
        while unallocated := children - set(shares):
            tokens_per_weight = (budget - sum(shares.values())) / sum(
                weights.get(child[-1], 1) for child in unallocated
            )
            targets = {
                child: tokens_per_weight * weights.get(child[-1], 1)
                for child in unallocated
            }
            capacity = {
                child: config.max_epochs * count_tokens(child) for child in unallocated
            }
            shares |= {
                child: capacity[child]
                for child in targets
                if capacity[child] < targets[child]
            } or targets
        return {
            leaf: leaf_budget
            for child, share in shares.items()
            for leaf, leaf_budget in allocate(child, share).items()
        }

    return allocate((), count_tokens(()))


def reference_samples(docs: list[tuple], budget: int, seed: int) -> list[tuple]:
    """Sample one leaf's documents until its token budget is exhausted, returning (id, epoch, shuffle key, tokens)."""

    def compute_shuffle_key(epoch: int, doc_id: int, text: str) -> int:
        state = 42
        for field in (
            struct.pack("<i", seed),
            struct.pack("<q", epoch),
            struct.pack("<q", doc_id),
        ):
            state = xxhash.xxh64_intdigest(field, state)
        state = xxhash.xxh64_intdigest(
            struct.pack("<Q", xxhash.xxh64_intdigest(text.encode(), 42)), state
        )
        return state - (state >> 63 << 64)

    samples = []
    for epoch in count():
        shuffled_docs = sorted(
            (compute_shuffle_key(epoch, doc_id, text), doc_id, num_tokens)
            for doc_id, text, num_tokens in docs
        )
        for shuffle_key, doc_id, num_tokens in shuffled_docs:
            if budget <= 0:
                return samples
            samples.append((doc_id, epoch, shuffle_key, min(num_tokens, budget)))
            budget -= num_tokens
