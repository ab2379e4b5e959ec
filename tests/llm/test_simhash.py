import re
from itertools import combinations

import numpy as np
import pytest

from logtriage.llm.batches import offsets_to_run_ids
from logtriage.llm.golay import fuzzy_blocking_keys, nearby_indices
from logtriage.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.llm.oracles import simhash
from tests.support import frame, get_query_plan, collect_sorted_rows


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_each_word_has_one_or_six_nearby_codewords():
    words = np.random.default_rng(0).integers(1 << 23, size=2000)
    assert {len(set(indices)) for indices in nearby_indices(words).tolist()} == {1, 6}


@pytest.mark.parametrize(
    "fingerprint", [0, -1, 0x1234_5678_9ABC_DEF0, -0x0FED_CBA9_8765_4321]
)
def test_fingerprints_within_four_bits_share_a_blocking_key(fingerprint):
    masks = [
        sum(bits)
        for count in range(5)
        for bits in combinations([1 << bit for bit in range(64)], count)
    ]
    base_keys = fuzzy_blocking_keys(np.array([fingerprint])).values
    for mask_batch in np.array_split(np.array(masks, np.uint64).view(np.int64), 20):
        keys, offsets = fuzzy_blocking_keys(mask_batch ^ fingerprint)
        assert len(
            np.unique(offsets_to_run_ids(offsets)[np.isin(keys, base_keys)])
        ) == len(mask_batch)


@pytest.mark.parametrize(
    "max_distance, rows_per_tile", [(4, 8), (4, 8192), (2, 1024), (0, 8)]
)
def test_dense_cluster_components_match_all_pairs_comparison(
    spread_spark, max_distance, rows_per_tile
):
    rng = np.random.default_rng(4)
    flipped_bits = [
        rng.choice(64, rng.integers(2, 6), replace=False) for _ in range(600)
    ]
    fingerprints = np.unique(
        np.array(
            [sum(1 << int(bit) for bit in bits) for bits in flipped_bits], np.uint64
        )
    ).view(np.int64)
    fingerprints = (fingerprints ^ 0x5DEE_CE66_D123_4567).tolist()
    df = frame(spread_spark, [(value,) for value in fingerprints], "fingerprint long")
    close_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    edges = build_fingerprint_edges(df, max_distance, rows_per_tile).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, close_pairs)


def test_isolated_pairs_match_at_hamming_distance_four_but_not_five(spark):
    rng = np.random.default_rng(6)
    fingerprints = rng.integers(-(2**63), 2**63, 4000)
    masks = [
        sum(1 << int(bit) for bit in rng.choice(64, 4 + i % 2, replace=False))
        for i in range(len(fingerprints))
    ]
    pairs = np.column_stack(
        [fingerprints, fingerprints ^ np.array(masks, np.uint64).view(np.int64)]
    )
    df = frame(spark, pairs.reshape(-1, 1).tolist(), "fingerprint long")
    edges = build_fingerprint_edges(df, max_distance=4, rows_per_tile=8192).collect()
    assert set(map(frozenset, edges)) == set(map(frozenset, pairs[::2].tolist()))


def test_groups_match_brute_force(spark):
    overlapping_texts = [
        " ".join(generate_text(1, 1300).split()[shift : shift + 1000])
        for shift in range(0, 150, 3)
    ]
    other_texts = [
        *[generate_text(seed, 50) for seed in range(30)],
        generate_text(3, 50).replace(" ", "\n "),
        generate_text(9, 20_000),
    ]
    texts = [*overlapping_texts, *other_texts, *EDGE_CASE_TEXTS]
    fingerprints = list(map(simhash, texts))
    close_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    groups = reference_connected_components(range(len(texts)), close_pairs)
    actual = collect_sorted_rows(near_duplicate_groups(documents(spark, texts)))
    assert [(value % 2**64, group) for _, value, group in actual] == list(
        zip(fingerprints, groups.values())
    )
    assert any(
        distance(fingerprints[doc_id], fingerprints[group]) > 4
        for doc_id, group in groups.items()
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (None, "a b"),
        (5, "A  B"),
        (5, "A  B"),
        (7, "a b"),
        (None, "c"),
        (None, "c"),
        (8, None),
        (9, ""),
        (7, "d"),
    ]
    ids, texts = zip(*rows)
    docs_df = with_clashing_columns(
        documents(spark, texts, ids), "doc", "row", "fingerprint", "copy_no"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "c"),
        (5, "A  B"),
        (7, "d"),
        (8, None),
    ]


def test_text_column_is_shuffled_once(spread_spark):
    plan = get_query_plan(
        drop_near_duplicates(documents(spread_spark, ["a b", "a b", "c"]))
    )
    shuffled_columns = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert sum("text#" in columns for columns in shuffled_columns) == 1


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_rejects_max_distance_beyond_blocking_guarantee(spark):
    with pytest.raises(ValueError):
        build_fingerprint_edges(
            frame(spark, [], "fingerprint long"), max_distance=5, rows_per_tile=8
        )
