"""A classifier that predicts which partitions hold a vector's neighbours (Dong et al., 2020).

It is fitted on a bounded sample: the sample's k-NN graph is split into balanced partitions with a
small edge cut, and a small neural network learns the partitions of each point and its neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from nearpast.llm.support.arrays import softmax

_GRAPH_DEGREE = 10
_ROWS_AT_ONCE = 512
_SMOOTHING_STEPS, _SWAP_ROUNDS = 60, 12
_HIDDEN = 128
_BATCH = 256
_EPOCHS = 10
_MIN_STEPS = 200
_RATE = 0.01


@dataclass(frozen=True)
class Router:
    """A neural network with one hidden layer, applied to centred and scaled vectors."""

    centre: np.ndarray
    scale: float
    layers: list[np.ndarray]

    @property
    def partitions(self) -> int:
        """The number of partitions."""
        return len(self.layers[-1])

    def preferences(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions by descending probability for each vector."""
        _, logits = _forward(
            self.layers, _standardize(vectors, self.centre, self.scale)
        )
        return np.argsort(-logits, axis=1, kind="stable")


def fit_router(sample: np.ndarray, n_partitions: int) -> Router:
    """Fit a router on `sample` with up to `n_partitions` partitions; small samples get fewer."""
    rng = np.random.default_rng(0)
    points = np.unique(sample, axis=0)
    centre = np.median(points, axis=0)
    scale = float(np.median(np.abs(points - centre).mean(axis=1))) or 1.0
    points = _standardize(points, centre, scale)
    n_partitions = max(1, min(n_partitions, len(points) // (2 * _GRAPH_DEGREE)))
    graph = build_neighbour_graph(points)
    labels = partition_graph(graph, n_partitions, rng)
    return Router(centre, scale, _train(points, labels[graph], n_partitions, rng))


def build_neighbour_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each point's nearest neighbours, including the point itself."""
    degree = min(_GRAPH_DEGREE + 1, len(points))
    sq_norms = (points**2).sum(axis=1)
    blocks = np.split(points, range(_ROWS_AT_ONCE, len(points), _ROWS_AT_ONCE))
    nearest = (
        np.argpartition(sq_norms - 2 * block @ points.T, degree - 1) for block in blocks
    )
    return np.concatenate([indices[:, :degree].copy() for indices in nearest])


def partition_graph(
    graph: np.ndarray, n_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node to one of `n_partitions` balanced partitions by recursive bisection."""
    labels = np.zeros(len(graph), np.int64)

    def split(
        nodes: np.ndarray, edges: np.ndarray, first_label: int, n_labels: int
    ) -> None:
        labels[nodes] = first_label
        if n_labels > 1:
            half = n_labels // 2
            is_upper = _bisect(edges, len(nodes), len(nodes) * half // n_labels, rng)
            for mask, start, count in (
                (~is_upper, first_label, half),
                (is_upper, first_label + half, n_labels - half),
            ):
                subgraph_edges = edges[:, mask[edges].all(axis=0)]
                split(nodes[mask], (mask.cumsum() - 1)[subgraph_edges], start, count)

    edges = np.stack([np.arange(len(graph)).repeat(graph.shape[1]), graph.ravel()])
    edges = edges[:, edges[0] != edges[1]]
    split(np.arange(len(graph)), np.hstack([edges, edges[::-1]]), 0, n_partitions)
    return labels


def _bisect(
    edges: np.ndarray, n_nodes: int, n_lower: int, rng: np.random.Generator
) -> np.ndarray:
    """Compute a spectral bisection by power iteration, then swap nodes to reduce the edge cut."""
    src, dst = edges
    degrees = np.bincount(src, minlength=n_nodes) + 1
    eigenvector = rng.normal(size=n_nodes)
    for _ in range(_SMOOTHING_STEPS):
        eigenvector = (eigenvector + np.bincount(src, eigenvector[dst], n_nodes)) / (
            degrees + 1
        )
        eigenvector -= np.average(eigenvector, weights=degrees)
        eigenvector /= np.abs(eigenvector).max() or 1
    is_upper = np.argsort(np.argsort(eigenvector)) >= n_lower
    for _ in range(_SWAP_ROUNDS):
        gains = np.bincount(
            src, np.where(is_upper[src] == is_upper[dst], -1, 1), n_nodes
        )
        # Only a random half of the nodes may move per round, or neighbours would oscillate.
        movable = np.flatnonzero(rng.random(n_nodes) < 0.5)
        movable = movable[np.argsort(-gains[movable], kind="stable")]
        pairs = np.array(
            list(zip(movable[is_upper[movable]], movable[~is_upper[movable]])), np.int64
        ).reshape(-1, 2)
        is_upper[pairs[gains[pairs].sum(axis=1) > 0]] ^= True
    return is_upper


def _train(
    points: np.ndarray,
    neighbour_labels: np.ndarray,
    n_partitions: int,
    rng: np.random.Generator,
) -> list[np.ndarray]:
    """Fit the partition distribution of each point's neighbours using cross-entropy and Adam."""
    shapes = [
        (points.shape[1], _HIDDEN),
        (_HIDDEN,),
        (_HIDDEN, n_partitions),
        (n_partitions,),
    ]
    layers = [
        rng.normal(0, 0.5 * shape[0] ** -0.5, shape).astype(np.float32)
        for shape in shapes
    ]
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in layers] for _ in range(2)
    )
    n_steps = max(_MIN_STEPS, _EPOCHS * len(points) // _BATCH)
    for step in range(1, n_steps + 1):
        batch = rng.integers(len(points), size=_BATCH)
        hidden, logits = _forward(layers, points[batch])
        d_logits = softmax(logits)
        target_indices = np.arange(_BATCH)[:, None], neighbour_labels[batch]
        np.subtract.at(d_logits, target_indices, 1 / neighbour_labels.shape[1])
        d_hidden = (d_logits @ layers[2].T) * (hidden > 0)
        grads = [
            points[batch].T @ d_hidden,
            d_hidden.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        ]
        learning_rate = (
            _RATE * (1 - step / n_steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for layer, first_moment, second_moment, grad in zip(
            layers, first_moments, second_moments, grads
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            layer -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return layers


def _standardize(vectors: np.ndarray, centre: np.ndarray, scale: float) -> np.ndarray:
    return np.clip((vectors - centre) / scale, -1e4, 1e4).astype(np.float32)


def _forward(
    layers: list[np.ndarray], points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(points @ layers[0] + layers[1], 0)
    return hidden, hidden @ layers[2] + layers[3]
