"""Test recall and false positives on synthetic obfuscated PII injected into the generated texts."""

import random
from collections import defaultdict
from statistics import mean

import pyarrow.parquet as pq

from logtriage.llm.personal_data import find_personal_data
from tests.llm.corpus import documents

DIGIT_NAMES = "zero one two three four five six seven eight nine".split()


def generate_identifier(kind: str, rng: random.Random) -> str:
    if kind == "email":
        mailbox = rng.choice(["jane", "jane.doe", "jo_li", f"ana{rng.randrange(99)}"])
        return f"{mailbox}@{rng.choice(['gmail.example', 'yahoo.example', 'example.org', 'lab.example.com'])}"
    if kind == "ip":
        return (
            f"{rng.choice(['192.0.2', '198.51.100', '203.0.113'])}.{rng.randrange(256)}"
        )
    if kind == "phone":
        return f"+1 {rng.randrange(200, 999)} 555 01{rng.randrange(100):02}"
    return rng.choice(
        ["4111 1111 1111 1111", "4242-4242-4242-4242", "5555 5555 5555 4444"]
    )


def spelled(identifier: str, group_separator: str) -> str:
    names = {**dict(zip("0123456789", DIGIT_NAMES)), ".": "dot", "+": "plus"}
    return group_separator.join(
        " ".join(map(names.get, group))
        for group in identifier.replace("-", " ").split()
    )


def generate_obfuscations(kind: str, identifier: str) -> dict[str, str]:
    common_variants = {
        "wide": identifier.translate(
            {code: code + 0xFEE0 for code in range(0x21, 0x7F)}
        ),
        "invisible": "\u200b".join(identifier),
        "escaped": "".join(f"&#{ord(character)};" for character in identifier),
    }
    if kind == "email":
        return common_variants | {
            "homoglyphs": identifier.translate(str.maketrans("aeop", "аеор")),
            "brackets": identifier.replace("@", " [at] ").replace(".", " (dot) "),
            "at and dot": identifier.replace("@", " at ").replace(".", " dot "),
            "at alone": identifier.replace("@", " at "),
        }
    separators = {
        "spelled": " ",
        "spelled with commas": ", ",
        "spelled with gaps": "  ",
    }
    return common_variants | {
        name: spelled(identifier, separator) for name, separator in separators.items()
    }


def test_recall_and_false_positives(spark, test_data):
    rng, texts, injected = random.Random(0), [], []
    for text in pq.read_table(test_data / "sf0.1" / "documents.parquet")[
        "text"
    ].to_pylist():
        kind = rng.choice(["email", "ip", "card", "phone"])
        variant, obfuscated = rng.choice(
            sorted(generate_obfuscations(kind, generate_identifier(kind, rng)).items())
        )
        prefix = text[: text.find(" ", rng.randint(0, len(text))) + 1] + '"'
        texts.append(f'{prefix}{obfuscated}" {text[len(prefix) - 1 :]}')
        injected.append(
            (variant, (kind, len(prefix), len(prefix) + len(obfuscated), True))
        )

    hits_by_variant = defaultdict(list)
    false_positives = 0
    for doc_id, spans in (
        find_personal_data(documents(spark, texts))
        .select("doc_id", "personal_data")
        .collect()
    ):
        variant, expected = injected[doc_id]
        hits_by_variant[variant].append(expected in map(tuple, spans))
        false_positives += sum(
            span.disguised and (span.end <= expected[1] or span.start >= expected[2])
            for span in spans
        )
    recall = {variant: mean(hits) for variant, hits in hits_by_variant.items()}
    # A plain word followed by "at" and an unknown domain looks like prose, so it is intentionally not flagged.
    assert recall.pop("at alone") > 0.8
    assert set(recall.values()) == {1} and false_positives == 0
