"""Construction and range search of a flat proximity graph over one shard of vectors.

Robust pruning and the greedy search follow Subramanya et al., "DiskANN" (2019). Points are the rows
of a matrix, and a graph is a matrix of neighbour indices, with each row padded with its own index.
"""

from __future__ import annotations

import numpy as np

# Vector components gathered per chunk, sized to fit in the CPU cache.
_GATHER_CELLS = 1 << 15


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances. Shifting the origin to ``others[0]`` keeps tiny distances precise."""
    points = points - others[0]
    others = others - others[0]
    squared_norms = np.square(points).sum(axis=1)[:, None] + np.square(others).sum(
        axis=1
    )
    return np.maximum(squared_norms - 2 * points @ others.T, 0)


def medoid(points: np.ndarray) -> int:
    """Return the index of the point with the smallest sum of squared distances to the others."""
    return int(squared_distances(points, points.mean(axis=0, keepdims=True)).argmin())


def build_robust_pruned_graph(
    points: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Select up to ``degree`` neighbours for each point, nearest first, pruning occluded candidates.

    A candidate is occluded if it is ``alpha`` times closer to a selected neighbour. A first pass with a
    factor of 1 secures the long-range edges out of a dense cluster before short ones fill the list.
    """
    indices = np.arange(len(points))
    distances = squared_distances(points, points).astype(np.float32)
    np.fill_diagonal(distances, 0)
    dist_to_selected = np.full_like(distances, np.inf)
    np.fill_diagonal(dist_to_selected, 0)
    prune_thresholds = distances.copy()
    # Distances sort like their bit patterns. Reversing the order lets us mask by multiplication, without branching.
    closeness = np.iinfo(np.int32).max - np.abs(distances).view(np.int32)
    in_first_pass = np.ones(len(points), dtype=bool)
    graph = np.repeat(indices[:, None], degree, axis=1)
    for slot in range(degree):
        candidate_scores = closeness * (dist_to_selected > prune_thresholds)
        nearest = candidate_scores.argmax(axis=1)
        found = candidate_scores[indices, nearest] > 0
        graph[found, slot] = nearest[found]
        np.minimum(
            dist_to_selected,
            distances.take(graph[:, slot], axis=0),
            out=dist_to_selected,
        )
        prune_thresholds[in_first_pass & ~found] /= alpha**2
        in_first_pass &= found
    return graph


def range_search(
    points: np.ndarray, graph: np.ndarray, reach: float, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Query the graph with every point and return the (query, point) pairs found within squared distance ``reach``.

    Each beam search starts at the medoid and expands the ``beam`` nearest points seen so far, until
    all of them have been expanded. The beam width doubles whenever over half of it is in range, so
    the number of results per query is unbounded. All queries run together as one batch.
    """
    count = len(points)
    distance_cache = np.full((count, count), np.inf, dtype=points.dtype)
    expanded = np.zeros((count, count), dtype=bool)
    is_candidate = np.zeros((count, count), dtype=bool)
    is_candidate[:, medoid(points)] = True
    beam_widths = np.full(count, beam)
    active = np.arange(count)
    while len(active):
        rows, candidates = _nonzero_indices(
            is_candidate & np.isinf(distance_cache[active])
        )
        distance_cache[active[rows], candidates] = 2 - 2 * cosine_similarities(
            points, active[rows], candidates
        )

        distances = distance_cache[active]
        num_in_range = (distances <= reach).sum(axis=1)
        while (needs_widening := 2 * num_in_range > beam_widths[active]).any():
            beam_widths[active[needs_widening]] *= 2
        cutoff = np.sort(distances, axis=1)[
            np.arange(len(active)), np.minimum(beam_widths[active], count) - 1
        ]
        rows, frontier = _nonzero_indices(
            (distances <= cutoff[:, None]) & np.isfinite(distances) & ~expanded[active]
        )
        expanded[active[rows], frontier] = True

        active, rows = np.unique(active[rows], return_inverse=True)
        is_candidate = np.zeros((len(active), count), dtype=bool)
        for neighbours in graph.T:
            is_candidate[rows, neighbours[frontier]] = True
    return _nonzero_indices(distance_cache <= reach)


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the true entries in ``mask``. Faster than ``np.nonzero``."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def cosine_similarities(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each ``(left, right)`` index pair. ``vectors`` must have unit length."""
    result = np.empty(len(left), dtype=vectors.dtype)
    chunk_size = max(_GATHER_CELLS // vectors.shape[1], 1)
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        result[chunk] = np.einsum(
            "ij,ij->i",
            vectors.take(left[chunk], axis=0),
            vectors.take(right[chunk], axis=0),
        )
    return result
