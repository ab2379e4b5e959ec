import numpy as np
import pytest

from logtriage.llm.neighbours import IndexSettings, build_index, nearest_neighbours
from logtriage.llm.partition_router import (
    partition_graph,
    l2_normalize,
    build_knn_graph,
)
from tests.llm.corpus import (
    INVALID_VECTORS,
    to_indexed_rows,
    create_vectors_df,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def generate_points(distribution: str, rows: int = 3000, dim: int = 16) -> np.ndarray:
    rng = np.random.default_rng(2)
    noise = rng.normal(size=(rows, dim))
    if distribution == "clustered":
        return l2_normalize(
            rng.normal(size=(40, dim))[rng.integers(40, size=rows)] + 0.2 * noise
        ).astype(float)
    return noise * rng.lognormal(sigma=0.5, size=(rows, 1))


def test_partitions_are_balanced_and_colocate_neighbours():
    points = generate_points("clustered")
    graph = build_knn_graph(points)
    partition_ids = partition_graph(graph, points, 10, np.random.default_rng(0))
    assert np.bincount(partition_ids).max() <= 331
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.9


@pytest.mark.parametrize(
    "shape, most_probed", [("clustered", 0.2), ("uneven norms", 0.7)]
)
def test_recall_against_brute_force_with_a_partial_sample(spark, shape, most_probed):
    points = generate_points(shape)
    vectors_df = create_vectors_df(spark, to_indexed_rows(points))
    index = build_index(
        vectors_df, 20, IndexSettings(sample_rows=1000, rows_per_tile=64)
    )
    neighbours = collect_sorted_rows(
        nearest_neighbours(vectors_df.filter("vec_id % 20 = 0"), index)
    )

    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 20)
        for vec_id in np.argsort(-scores[query_id])[:20]
    }
    assert index.sizes.sum() == 3000 and index.probes <= most_probed * len(index.sizes)
    assert len(neighbours) == len(expected)
    assert len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in neighbours}
    ) >= 0.9 * len(expected)
    assert [row[3] for row in neighbours] == pytest.approx(
        [scores[query_id, vec_id] for query_id, _, vec_id, _ in neighbours], abs=1e-12
    )
    assert neighbours == sorted(neighbours, key=lambda row: (row[0], -row[3], row[2]))


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    points = generate_points("clustered", rows=600)
    points[::3] = points[0]
    vectors_df = create_vectors_df(spark, to_indexed_rows(points))
    neighbours = nearest_neighbours(
        vectors_df.filter("vec_id = 6"),
        build_index(vectors_df, 4, IndexSettings(rows_per_tile=30)),
    )
    assert collect_sorted_rows(neighbours, "rank", "vec_id") == [
        (1, 0),
        (2, 3),
        (3, 9),
        (4, 12),
    ]


def test_handles_edge_case_rows(spark):
    valid_rows = [(0, [1.0, 2.0]), (1, [-1.0]), (2, [0.5, 0.0, 4.0])]
    rows = [
        *valid_rows,
        valid_rows[0],
        (None, [1.0]),
        (3, [0.0, -0.0]),
        (4, []),
        *enumerate(INVALID_VECTORS, start=10),
    ]
    vectors_df = with_clashing_columns(
        create_vectors_df(spark, rows), "cell", "score", "rank", "query_id"
    )
    assert collect_sorted_rows(
        nearest_neighbours(vectors_df, build_index(vectors_df, 20))
    ) == [
        (0, 1, 2, 0.5),
        (0, 2, 1, -1.0),
        (1, 1, 2, -0.5),
        (1, 2, 0, -1.0),
        (2, 1, 0, 0.5),
        (2, 2, 1, -0.5),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_row_table_has_no_neighbours(spark, rows):
    assert (
        nearest_neighbours(
            create_vectors_df(spark, rows),
            build_index(create_vectors_df(spark, rows), 20),
        ).count()
        == 0
    )
