"""Test the distributed primitives against brute-force references on skewed, multi-partition data."""

from itertools import accumulate, combinations, groupby
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from logtriage.distributed.bloom import might_match
from logtriage.distributed.checkpoints import get_checkpoint_dir
from logtriage.distributed.components import with_component
from logtriage.distributed.copies import (
    count_duplicates,
    expand_duplicates,
    explode_with_copy_no,
)
from logtriage.distributed.joins import lookup, range_join
from logtriage.distributed.ordered import running
from logtriage.distributed.similarity import (
    find_nearest_sets,
    find_similar_pairs,
    build_similarity_edges,
)
from tests.support import frame, get_query_plan, collect_sorted_rows


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def test_running_aggregates_span_partitions(spread_spark):
    rng = Random(1)
    rows = sorted(
        (rng.choice("aaaabcd"), n, rng.randint(-9, 9), rng.choice([None, None, n % 97]))
        for n in range(600)
    )
    df = frame(
        spread_spark,
        rng.sample(rows, len(rows)),
        "name string, n int, step int, mark int",
    )
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        _, numbers, steps, marks = zip(*group)
        running_max = accumulate(
            marks,
            lambda a, b: max(
                (mark for mark in (a, b) if mark is not None), default=None
            ),
        )
        expected += zip(numbers, accumulate(steps), running_max)
    result_df = running(
        df,
        ["name"],
        ["n"],
        sums={"total": F.col("step")},
        maxima={"highest": F.col("mark")},
    )
    assert collect_sorted_rows(result_df, "n", "total", "highest") == sorted(expected)


def test_duplicate_counts_round_trip_across_chunks(spark):
    counts_df = count_duplicates(
        spark.range(25_003).selectExpr("if(id < 25001, NULL, id) AS name")
    )
    assert collect_sorted_rows(count_duplicates(expand_duplicates(counts_df))) == [
        (None, 25_001),
        (25_001, 1),
        (25_002, 1),
    ]
    assert collect_sorted_rows(
        explode_with_copy_no(counts_df).filter("name IS NULL"), "copy_no"
    ) == [(n,) for n in range(25_001)]


def test_range_join_finds_exactly_the_points_in_each_range(spread_spark):
    rng = Random(2)
    points = [
        0,
        15,
        16,
        255,
        256,
        65_535,
        65_536,
        2**31 - 1,
        *[int(1.4 ** rng.uniform(0, 45)) for _ in range(200)],
    ]
    bounds = [None, -(2**63), -1, 2**63 - 1, *points, *[point + 1 for point in points]]
    ranges = [(n, rng.choice(bounds), rng.choice(bounds)) for n in range(150)]
    ranges += [(150, -(2**63), 2**63 - 1), (151, 16, 16)]
    expected = {
        (n, p)
        for n, low, high in ranges
        if None not in (low, high)
        for p in points
        if low <= p <= high
    }
    ranges_df = frame(spread_spark, ranges, "n int, low bigint, high bigint")
    points_df = frame(spread_spark, zip(points), "point int")
    assert collect_sorted_rows(
        range_join(ranges_df, "low", "high", points_df, "point"), "n", "point"
    ) == sorted(expected)


def test_range_join_matches_point_once_per_distinct_part(spark):
    ranges_df = frame(
        spark, [(1, 0, 20), (2, 20, 30)], "n int, low bigint, high bigint"
    )
    points_df = frame(
        spark, [(5, 0), (5, 0), (5, 1), (20, 7), (31, 0)], "point int, part int"
    )
    joined_df = range_join(ranges_df, "low", "high", points_df, "point", "part")
    assert collect_sorted_rows(joined_df, "n", "point", "part") == [
        (1, 5, 0),
        (1, 5, 1),
        (1, 20, 7),
        (2, 20, 7),
    ]


def test_lookup_allows_adaptive_skew_join(spread_spark):
    session = spread_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(60_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "xxhash64(id) AS payload"
    )
    joined_df = lookup(df, df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 60_000
    assert "SortMergeJoin(skew=true)" in get_query_plan(joined_df)


def test_components_converge_on_long_chains_and_stars(spark):
    rng = Random(3)
    nodes = rng.sample(range(1000), 500)
    chain = nodes[:200]
    star = nodes[200:300]
    rest = nodes[300:]
    edges = [*zip(chain, chain[1:]), *[(max(star), node) for node in star]]
    edges += [tuple(rng.choices(rest, k=2)) for _ in range(90)]
    result_df = with_component(
        frame(spark, zip(nodes), "node int"),
        "node",
        frame(spark, edges * 2, "a int, b int"),
    )
    assert dict(collect_sorted_rows(result_df)) == reference_connected_components(
        nodes, edges
    )


@pytest.fixture(scope="module")
def sets():
    """Return random sets over a small alphabet, a clique with one unique item each, duplicates and a disjoint set."""
    rng = Random(4)
    random_sets = [
        set(rng.sample("abcdefghijk", rng.randint(1, 10))) for _ in range(120)
    ]
    clique = [{*"lmnopqrstu", f"own{n}"} for n in range(60)]
    return dict(enumerate([*random_sets, *clique, {"v", "w"}, {"v", "w"}, {"loner"}]))


@pytest.fixture(scope="module")
def members(spread_spark, sets):
    rows = [(set_id, item) for set_id, items in sets.items() for item in items]
    return frame(spread_spark, rows, "set_id int, item string")


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similarity_join_finds_all_pairs_across_tiles(sets, members, threshold):
    all_pairs = [(a, b, jaccard(sets[a], sets[b])) for a, b in combinations(sets, 2)]
    expected = [pair for pair in all_pairs if pair[2] >= threshold]
    assert (
        collect_sorted_rows(find_similar_pairs(members, threshold, tails_per_tile=10))
        == expected
    )

    edges = collect_sorted_rows(
        build_similarity_edges(members, threshold, tails_per_tile=10)
    )
    assert reference_connected_components(
        sets, edges
    ) == reference_connected_components(sets, [pair[:2] for pair in expected])
    assert len({edge for edge in edges if "l" in sets[edge[0]]}) <= 60


@pytest.mark.parametrize("tolerance, common", [(1.0, set()), (0.9, {"in all sets"})])
def test_nearest_set_is_within_tolerance_of_best_match(
    spread_spark, sets, tolerance, common
):
    large_sets = {
        900 + n: {"a", *[f"item{item}" for item in range(400 * n, 400 * n + 1500)]}
        for n in range(4)
    }
    sets = {set_id: items | common for set_id, items in (sets | large_sets).items()}
    members_df = frame(
        spread_spark,
        [(a, item) for a in sets for item in sets[a]],
        "set_id int, item string",
    )
    max_similarity = {
        a: max(jaccard(sets[a], sets[b]) for b in sets if b % 3 == 0)
        for a in sets
        if a % 3
    }
    matches = collect_sorted_rows(
        find_nearest_sets(
            members_df, F.col("set_id") % 3 == 0, tolerance, tails_per_tile=10
        )
    )
    assert [a for a, _, _ in matches] == [
        a for a in max_similarity if max_similarity[a]
    ]
    assert all(
        similarity >= tolerance * max_similarity[a] for a, _, similarity in matches
    )
    assert all(
        b % 3 == 0 and jaccard(sets[a], sets[b]) == similarity
        for a, b, similarity in matches
    )


def test_checkpoint_dir_is_set_from_session_config():
    recorded_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert [get_checkpoint_dir(session)] == recorded_dirs == ["hdfs:///shared"]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    "max_bytes, most_strays", [(1_000_000, 0.005), (20_000, 0.1), (8, 1)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, max_bytes, most_strays
):
    df = spark.range(300_000).selectExpr("id", "nullif(string(id % 7), '0') AS name")
    filtered_df = df.filter(might_match(df.filter("id % 10 = 0"), max_bytes=max_bytes))
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert true_positives == 30_000 and false_positives <= most_strays * 270_000


def test_empty_bloom_filter_matches_nothing(spark):
    assert spark.range(1000).filter(might_match(spark.range(0))).isEmpty()
