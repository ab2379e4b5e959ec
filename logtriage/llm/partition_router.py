"""Learn a space partitioning from a sample of vectors (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-nearest-neighbour graph is split into balanced partitions with a small edge cut. A small neural network
is then trained to predict, from a vector alone, which partitions contain its neighbours.
"""

import math
from typing import NamedTuple

import numpy as np

from logtriage.llm.fitting import softmax
from logtriage.llm.vectors import top_k_per_group

_GRAPH_DEGREE = 15
_MAX_IMBALANCE = 1.1
_SMOOTHING_STEPS = 20
_REFINING_SWEEPS = 20
_ROW_BATCH_SIZE = 256
_HIDDEN_UNITS = 128
# Longer training overfits the sample and routes unseen vectors less accurately.
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.003


class Router(NamedTuple):
    """A network with one hidden layer and a skip connection from input to output."""

    direct: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    bias: np.ndarray

    def logits(self, points: np.ndarray) -> np.ndarray:
        """Score how likely each partition is to contain each point's neighbours. Points are L2-normalised first."""
        return self.layers(l2_normalize(points))[1]

    def layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(inputs @ self.inner, 0)
        return hidden, inputs @ self.direct + hidden @ self.outer + self.bias


def fit_router(sample: np.ndarray, num_partitions: int, seed: int) -> Router:
    rng = np.random.default_rng(seed)
    inputs = l2_normalize(sample)
    graph = build_knn_graph(inputs)
    assignments = partition_graph(graph, inputs, num_partitions, rng)
    return _train(inputs, assignments[graph], num_partitions, rng)


def l2_normalize(points: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    return (points / np.maximum(norms, np.finfo(np.float64).tiny)).astype(np.float32)


def build_knn_graph(points: np.ndarray, degree: int = _GRAPH_DEGREE) -> np.ndarray:
    """Return each point's nearest-neighbour indices by inner product. For unit vectors, these include the point itself."""
    k = min(degree + 1, len(points))
    blocks = (
        points[start : start + _ROW_BATCH_SIZE] @ points.T
        for start in range(0, len(points), _ROW_BATCH_SIZE)
    )
    return np.vstack(
        [np.argpartition(products, -k, axis=1)[:, -k:].copy() for products in blocks]
    )


def partition_graph(
    graph: np.ndarray, points: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign nodes to partitions by recursive spectral bisection, then reduce the edge cut within capacity limits."""
    src = np.repeat(np.arange(len(graph)), graph.shape[1])
    dst = graph.ravel()
    edges = np.hstack([[src, dst], [dst, src]])
    edges = edges[:, edges[0] != edges[1]]
    assignments = _bisect(points, edges, num_partitions)
    capacity = math.ceil(_MAX_IMBALANCE * len(graph) / num_partitions)
    for _ in range(_REFINING_SWEEPS):
        move_keys, edge_counts = np.unique(
            edges[0] * num_partitions + assignments[edges[1]], return_counts=True
        )
        node, target = np.divmod(move_keys, num_partitions)
        gain = (
            edge_counts
            - np.bincount(
                node, edge_counts * (target == assignments[node]), len(graph)
            )[node]
        )
        free_capacity = capacity - np.bincount(assignments, minlength=num_partitions)
        # Only a random half of the nodes may move per sweep; otherwise two neighbours could swap indefinitely.
        moves = np.flatnonzero(
            (gain > 0)
            & (free_capacity[target] > 0)
            & (rng.random(len(graph)) < 0.5)[node]
        )
        moves = moves[top_k_per_group(node[moves], target[moves], gain[moves], 1)]
        moves = moves[np.lexsort((-gain[moves], target[moves]))]
        accepted = moves[
            np.arange(len(moves)) - np.searchsorted(target[moves], target[moves])
            < free_capacity[target[moves]]
        ]
        assignments[node[accepted]] = target[accepted]
    return assignments


def _bisect(points: np.ndarray, edges: np.ndarray, num_partitions: int) -> np.ndarray:
    """Recursively split at a quantile of the Fiedler vector, estimated by power iteration from the principal axis."""
    assignments = np.zeros(len(points), np.int64)
    if num_partitions == 1 or len(points) < 2:
        return assignments
    centred = points - points.mean(axis=0)
    fiedler = centred @ np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
    degrees = np.maximum(np.bincount(edges[0], minlength=len(points)), 1)
    for _ in range(_SMOOTHING_STEPS):
        fiedler = (
            fiedler + np.bincount(edges[0], fiedler[edges[1]], len(points)) / degrees
        )
        fiedler -= fiedler.mean()
    lower_partitions = num_partitions // 2
    is_lower = (
        np.argsort(np.argsort(fiedler, kind="stable"))
        < len(points) * lower_partitions // num_partitions
    )
    for side_mask, offset, side_partitions in (
        (is_lower, 0, lower_partitions),
        (~is_lower, lower_partitions, num_partitions - lower_partitions),
    ):
        subgraph_edges = (np.cumsum(side_mask) - 1)[
            edges[:, side_mask[edges].all(axis=0)]
        ]
        assignments[side_mask] = offset + _bisect(
            points[side_mask], subgraph_edges, side_partitions
        )
    return assignments


def _train(
    inputs: np.ndarray,
    neighbour_partitions: np.ndarray,
    num_partitions: int,
    rng: np.random.Generator,
) -> Router:
    """Train with RMSProp, minimising cross-entropy against the partition distribution of each point's neighbours."""
    dim = inputs.shape[1]
    initial_weights = [
        np.zeros((dim, num_partitions)),
        rng.normal(size=(dim, _HIDDEN_UNITS)),
        np.zeros((_HIDDEN_UNITS, num_partitions)),
    ]
    router = Router(
        *[
            weights.astype(np.float32)
            for weights in (*initial_weights, np.zeros(num_partitions))
        ]
    )
    mean_squares = [np.zeros_like(weights) for weights in router]
    for step in range(_TRAINING_STEPS):
        batch_idx = rng.integers(len(inputs), size=_ROW_BATCH_SIZE)
        hidden, logits = router.layers(inputs[batch_idx])
        error = softmax(logits)
        np.subtract.at(
            error,
            (np.arange(len(batch_idx))[:, None], neighbour_partitions[batch_idx]),
            1 / neighbour_partitions.shape[1],
        )
        hidden_error = (error @ router.outer.T) * (hidden > 0)
        gradients = (
            inputs[batch_idx].T @ error,
            inputs[batch_idx].T @ hidden_error,
            hidden.T @ error,
            error.sum(axis=0),
        )
        for weights, gradient, mean_square in zip(router, gradients, mean_squares):
            mean_square += (gradient**2 - mean_square) / min(step + 1, 100)
            weights -= (
                _LEARNING_RATE
                * (1 - step / _TRAINING_STEPS)
                * gradient
                / (np.sqrt(mean_square) + 1e-8)
            )
    return router
