"""Cover trees over one tile of integer vectors, and dual-tree maximum inner product search.

Based on Beygelzimer, Kakade and Langford (2006) and Curtin and Ram (2014). If a query lies within ``r`` of ``a`` and a
candidate within ``s`` of ``b``, their inner product is at most ``a·b + r|b| + s|a| + rs``. A pair of nodes is pruned
when that bound is below the lowest k-th score among the node's queries.
"""

import numpy as np

from logtriage.llm.batches import sizes_to_offsets, concat_ranges
from logtriage.llm.vectors import top_k_per_group

NO_SCORE = -np.iinfo(np.int64).max

_SCALE_STEP = 1.3
_LEAF_POINTS = 64
_FIRST_LEAVES = 4
# Relative tolerance added to each bound, well above its floating-point rounding error.
_SLACK = 1e-9


class CoverTree:
    """An array-backed cover tree rooted at node 0.

    A node holds ``size`` points starting at ``start``, and has ``children`` child nodes starting at ``first_child``.
    The children of a node cover it with balls smaller by a fixed factor, their centres are further apart than that
    smaller radius, and the first child shares its parent's centre.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = _LEAF_POINTS):
        coordinates = points.astype(np.float64)
        self.order = np.arange(len(points))
        nodes, node_metadata = [(0, 0, len(points))], []
        for centre, start, size in nodes:
            members = self.order[start : start + size]
            distances = np.linalg.norm(
                coordinates[members] - coordinates[centre], axis=1
            )
            radius, first_child = distances.max(), len(nodes)
            if size > leaf_size and radius > 0:
                new_centres, assignments = _select_cover_centres(
                    coordinates[members], distances, radius / _SCALE_STEP
                )
                sizes = np.bincount(assignments)
                nodes.extend(
                    zip(
                        [centre, *members[new_centres]],
                        start + sizes_to_offsets(sizes),
                        sizes,
                    )
                )
                members[:] = members[np.argsort(assignments, kind="stable")]
            node_metadata.append((radius, first_child, len(nodes) - first_child))
        centres, self.start, self.size = map(np.array, zip(*nodes))
        self.radius, self.first_child, self.children = map(
            np.array, zip(*node_metadata)
        )
        self.centre = coordinates[centres]
        self.norm = np.linalg.norm(self.centre, axis=1)


def score_bound(products: np.ndarray, norm_a, radius_a, norm_b, radius_b) -> np.ndarray:
    """Return an upper bound on the inner products between two balls, given the product and norms of their centres."""
    max_norm_product = (norm_a + radius_a) * (norm_b + radius_b)
    return products + max_norm_product * (1 + _SLACK) - norm_a * norm_b


class DualTreeSearch:
    """Find each query's top ``count`` candidates that meet its minimum score, excluding those with the query's id."""

    def __init__(
        self,
        query_ids,
        queries,
        min_scores,
        data_ids,
        data,
        count: int,
        leaf_size: int = _LEAF_POINTS,
    ):
        self._query_tree = CoverTree(queries, leaf_size)
        self._data_tree = CoverTree(data, leaf_size)
        query_order = self._query_tree.order
        data_order = self._data_tree.order
        # Floating-point products are much faster, and exact while every partial sum stays below 2 ** 53.
        max_product = (
            np.linalg.norm(queries, axis=1).max() * np.linalg.norm(data, axis=1).max()
        )
        exact_dtype = np.float64 if max_product < 2**52 else np.int64
        self._query_ids = query_ids[query_order]
        self._queries = queries[query_order].astype(exact_dtype)
        self._data_ids = data_ids[data_order]
        self._data = data[data_order].astype(exact_dtype)
        self._floors = min_scores[query_order]
        self._scores = np.full((len(queries), count), NO_SCORE)
        self._ids = np.zeros((len(queries), count), np.int64)
        self.pairs_scored = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query ids, candidate ids and scores of the matches."""
        tree = self._query_tree
        stack = [(0, np.zeros(1, np.int64))]
        while stack:
            node, cover = stack.pop()
            cover = self._refine(node, cover)
            if tree.children[node] and len(cover):
                stack += [
                    (tree.first_child[node] + child, cover)
                    for child in range(tree.children[node])
                ]
            else:
                self._scan_leaves(node, cover)
        rows, ranks = np.nonzero(self._scores > NO_SCORE)
        return self._query_ids[rows], self._ids[rows, ranks], self._scores[rows, ranks]

    def _refine(self, node: int, cover: np.ndarray) -> np.ndarray:
        """Prune the data nodes and expand those with at least the query node's radius, or all if it is a leaf."""
        data = self._data_tree
        radius_threshold = (
            self._query_tree.radius[node] if self._query_tree.children[node] else 0
        )
        while True:
            cover = self._prune(node, cover)
            expand = (data.children[cover] > 0) & (
                data.radius[cover] >= radius_threshold
            )
            if not expand.any():
                return cover
            cover = np.concatenate(
                [
                    cover[~expand],
                    concat_ranges(
                        data.first_child[cover[expand]], data.children[cover[expand]]
                    ),
                ]
            )

    def _prune(self, node: int, cover: np.ndarray) -> np.ndarray:
        """Return the data nodes that could still improve the results of a query in ``node``, highest bound first."""
        tree, data = self._query_tree, self._data_tree
        products = data.centre[cover] @ tree.centre[node]
        bounds = score_bound(
            products,
            tree.norm[node],
            tree.radius[node],
            data.norm[cover],
            data.radius[cover],
        )
        can_improve = (
            bounds
            >= self._floors[tree.start[node] : tree.start[node] + tree.size[node]].min()
        )
        return cover[can_improve][np.argsort(-bounds[can_improve], kind="stable")]

    def _scan_leaves(self, node: int, leaves: np.ndarray) -> None:
        """Score leaves in batches of increasing size. Each batch raises the k-th scores used to prune the rest."""
        start = self._query_tree.start[node]
        end = self._query_tree.start[node] + self._query_tree.size[node]
        batch_size = _FIRST_LEAVES
        while len(leaves):
            candidates = concat_ranges(
                self._data_tree.start[leaves[:batch_size]],
                self._data_tree.size[leaves[:batch_size]],
            )
            for block_start in range(start, end, _LEAF_POINTS):
                self._score(
                    slice(block_start, min(block_start + _LEAF_POINTS, end)), candidates
                )
            leaves = self._prune(node, leaves[batch_size:])
            batch_size = 4 * batch_size

    def _score(self, rows: slice, candidates: np.ndarray) -> None:
        scores = (self._queries[rows] @ self._data[candidates].T).astype(np.int64)
        self.pairs_scored += scores.size
        ids = self._data_ids[candidates]
        row, column = np.nonzero(
            (scores >= self._floors[rows, None]) & (ids != self._query_ids[rows, None])
        )
        num_queries, k = self._scores[rows].shape
        groups = np.concatenate([np.repeat(np.arange(num_queries), k), row])
        ids = np.concatenate([self._ids[rows].ravel(), ids[column]])
        scores = np.concatenate([self._scores[rows].ravel(), scores[row, column]])
        top_indices = top_k_per_group(groups, ids, scores, k).reshape(num_queries, k)
        self._ids[rows], self._scores[rows] = ids[top_indices], scores[top_indices]
        self._floors[rows] = np.maximum(self._floors[rows], self._scores[rows, -1])


def _select_cover_centres(
    points: np.ndarray, distances: np.ndarray, radius: float
) -> tuple[list[int], np.ndarray]:
    """Add centres furthest-first until all points are within ``radius`` of one. Return them and the assignments."""
    centres = []
    assignments = np.zeros(len(points), np.int64)
    sq_distances = distances**2
    while sq_distances[furthest := sq_distances.argmax()] > radius**2:
        centres.append(furthest)
        offsets = points - points[furthest]
        new_sq_distances = np.einsum("ij,ij->i", offsets, offsets)
        assignments[new_sq_distances < sq_distances] = len(centres)
        sq_distances = np.minimum(sq_distances, new_sq_distances)
    return centres, assignments
