import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from logtriage.llm.filter_audit import audit_filter_orders, evaluate_filters
from logtriage.llm.queries import CLEANING_FILTERS, filter_interactions
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import frame, get_query_plan, collect_sorted_rows


def words(distinct: int, repeats: int = 0) -> str:
    return " ".join([f"w{i:03}" for i in range(distinct)] + ["w000"] * repeats)


# Texts on either side of each threshold.
BORDERLINE_TEXTS = [
    words(49),
    words(50),
    words(65, 35),
    words(64, 36),
    "A" + "😀" * 19,
    "A" + "😀" * 18,
    words(60) + " |",
]


def get_failed_filters(doc_id, text: str, rows: list[tuple]) -> set[str]:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    outcomes = {
        "A": len(tokens) < 50,
        "B": 100 * len(set(tokens)) < 65 * len(tokens),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": any(
            None not in (doc_id, row[0]) and row[0] < doc_id and (row[1] or "") == text
            for row in rows
        ),
    }
    return {name for name, failed in outcomes.items() if failed}


def reference_filter_audit(
    rows: list[tuple], good_ids: set, toxic_ids: set
) -> list[tuple]:
    evaluated = [
        (source or "", doc_id, get_failed_filters(doc_id, text or "", rows))
        for doc_id, text, source in rows
    ]
    steps, total_removed = [], Counter()
    for part in {part for part, _, _ in evaluated}:
        for order in map("".join, permutations("ABCDE")):
            remaining, already_removed = [
                doc[1:] for doc in evaluated if doc[0] == part
            ], []
            for step, name in enumerate(order, start=1):
                removed, remaining = [doc for doc in remaining if name in doc[1]], [
                    doc for doc in remaining if name not in doc[1]
                ]
                redundant = sum(
                    name in failed_filters for _, failed_filters in already_removed
                )
                unique = sum(failed_filters == {name} for _, failed_filters in removed)
                removed_by_label = [
                    sum(doc_id in ids for doc_id, _ in removed)
                    for ids in (good_ids, toxic_ids)
                ]
                steps.append(
                    (
                        part,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        *removed_by_label,
                    )
                )
                total_removed[part, name] += len(removed)
                already_removed += removed
    return sorted(
        (part, order, step, *metrics, total_removed[part, order[step - 1]])
        for part, order, step, *metrics in steps
    )


def test_audit_matches_reference_for_every_filter_order(spread_spark, tmp_path):
    rng = random.Random(0)
    texts = [
        *BORDERLINE_TEXTS,
        *EDGE_CASE_TEXTS,
        words(999, 100_000),
        words(70).upper(),
        *map(words, range(50, 70)),
    ]
    rows = [
        (doc_id, rng.choice(texts), rng.choice(["web", "web", "Web", "", None]))
        for doc_id in range(-5, 120)
    ]
    rows += [
        *rows[:9],
        (None, texts[0], "web"),
        (None, words(300), "web"),
        (3, words(301), "rare"),
    ]
    labels = [
        (doc_id, rng.choice([0, 1, None]), rng.choice([0, 1, 2]))
        for doc_id in [None, *range(100), 999]
    ]
    docs = frame(spread_spark, rows, "doc_id long, text string, source string")
    docs = with_clashing_columns(docs, "words", "part", "fails", "mask", "toxic")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    frame(
        spread_spark, labels * 2, "doc_id long, quality int, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    good_ids, toxic_ids = [
        {label[0] for label in labels[1:] if label[column] == 1} for column in (1, 2)
    ]
    assert collect_sorted_rows(
        filter_interactions(spread_spark, str(tmp_path))
    ) == reference_filter_audit(rows, good_ids, toxic_ids)


def test_supports_custom_filters_and_names(spark):
    docs = documents(spark, ["a", "a", "a b", "a b", "c d"])
    outcomes = evaluate_filters(
        docs, {"short": "nullif(size(words), 2) < 2"}, "copy", part=F.lit("all")
    )
    assert collect_sorted_rows(
        audit_filter_orders(outcomes, separator=">").drop("part")
    ) == [
        ("copy>short", 1, 3, 2, 0, 1, 3),
        ("copy>short", 2, 2, 1, 1, 1, 3),
        ("short>copy", 1, 3, 2, 0, 1, 3),
        ("short>copy", 2, 2, 1, 1, 1, 3),
    ]


def test_rejects_too_many_filters(spark):
    outcomes = evaluate_filters(
        documents(spark, ["a"]), dict.fromkeys("ABCDEF", "TRUE"), "G", F.lit("")
    )
    with pytest.raises(ValueError, match="at most 6"):
        audit_filter_orders(outcomes)


def test_empty_table_returns_no_rows_without_udfs_or_cross_joins(spark, recorded_plans):
    audit = audit_filter_orders(
        evaluate_filters(documents(spark, []), CLEANING_FILTERS, "E", F.lit(""))
    )
    assert audit.collect() == []
    assert not re.search(
        "Python|Cartesian|NestedLoop", "".join([*recorded_plans, get_query_plan(audit)])
    )
