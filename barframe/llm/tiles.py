"""Exact nearest-neighbour search between two blocks of vectors, using tiled int8 dot products.

A unit vector ``u`` is quantized to ``scale * codes``, with L2 quantization error ``error``. The dot product of two
quantized vectors with errors ``e`` and ``f`` differs from the true cosine similarity by at most ``e + (1 + e) * f``.
Every pair not pruned by that bound is rescored in double precision, so no true neighbour is missed.
"""

import heapq
from collections.abc import Iterator

import numpy as np

_MAX_QUANTIZED_VALUE = 127
_QUERIES_PER_TILE = 256
_CANDIDATES_PER_TILE = 2048
_MAX_BATCH_VALUES = 1 << 20

# Upper bound on the float32 rounding error from scaling a quantized dot product.
_ROUNDING_TOLERANCE = 1e-6


class VectorBlock:
    """Finite, non-zero vectors of the same dimension, with their ids and int8-quantized codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        # Scaling by a power of two preserves cosine similarity and avoids overflow or underflow in the norms.
        mantissas, exponents = np.frexp(np.abs(vectors).max(axis=1).astype(np.float64))
        self.values = np.ldexp(vectors.astype(np.float64), -exponents[:, None])
        self.norms = np.sqrt((self.values * self.values).sum(axis=1))
        step_sizes = mantissas / _MAX_QUANTIZED_VALUE
        self.codes = np.rint(self.values / step_sizes[:, None]).astype(np.int8)
        self.scales = step_sizes / self.norms
        self.errors = (
            np.linalg.norm(self.values - self.codes * step_sizes[:, None], axis=1)
            / self.norms
        )


class TopKSearch:
    """Tracks the top ``k`` candidates for each query in a block, using one min-heap per query."""

    def __init__(self, queries: VectorBlock, k: int):
        self._queries, self._k = queries, k
        self._heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
        # Per-query lower bound on the score needed to enter the top k.
        self._floors = np.full(len(queries.ids), -np.inf)
        self.recomputed = 0

    def meet(self, candidates: VectorBlock) -> None:
        """Update the heaps with the candidates that pass pruning, excluding self-matches by id."""
        rows, columns = self._survivors(candidates)
        self.recomputed += len(rows)
        scores = _cosine_similarities(self._queries, rows, candidates, columns)
        ids = candidates.ids[columns]
        order = np.lexsort((ids, -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < self._k]
        for row, score, candidate_id in zip(
            rows[top_k].tolist(), scores[top_k].tolist(), ids[top_k].tolist()
        ):
            heap = self._heaps[row]
            (heapq.heappush if len(heap) < self._k else heapq.heappushpop)(
                heap, (score, -candidate_id)
            )
            if len(heap) == self._k:
                self._floors[row] = heap[0][0]

    def nearest(self) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query index, candidate id, score)`` for each query's current top candidates."""
        return (
            (row, -negated_id, score)
            for row, heap in enumerate(self._heaps)
            for score, negated_id in heap
        )

    def _survivors(self, candidates: VectorBlock) -> tuple[np.ndarray, np.ndarray]:
        queries, min_scores = self._queries, self._floors
        # Apply each query's scale to its threshold instead of its scores to save a pass over the tile.
        tile = _quantized_dot_products(queries.codes, candidates.codes)
        tile *= candidates.scales.astype(tile.dtype)
        for row in np.flatnonzero(np.isin(queries.ids, candidates.ids)):
            tile[row, candidates.ids == queries.ids[row]] = -np.inf
        margins = (
            queries.errors
            + (1 + queries.errors) * candidates.errors.max()
            + _ROUNDING_TOLERANCE
        )
        if np.isinf(min_scores).any() and len(candidates.ids) >= self._k:
            min_scores = np.maximum(
                min_scores,
                np.partition(tile, -self._k)[:, -self._k] * queries.scales - margins,
            )
        thresholds = ((min_scores - margins) / queries.scales).astype(tile.dtype)
        return np.divmod(np.flatnonzero(tile > thresholds[:, None]), tile.shape[1])


def search_block(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(query index, neighbour id, cosine similarity)`` for each query's top ``k``, with ties to lower ids."""
    query_slices = [
        slice(start, start + _QUERIES_PER_TILE)
        for start in range(0, len(queries), _QUERIES_PER_TILE)
    ]
    searches = [
        TopKSearch(VectorBlock(query_ids[rows], queries[rows]), k)
        for rows in query_slices
    ]
    candidate_indices = _prune_duplicate_vectors(ids, vectors, k)
    for start in range(0, len(candidate_indices), _CANDIDATES_PER_TILE):
        tile_indices = candidate_indices[start : start + _CANDIDATES_PER_TILE]
        candidates = VectorBlock(ids[tile_indices], vectors[tile_indices])
        for search in searches:
            search.meet(candidates)
    for rows, search in zip(query_slices, searches):
        yield from (
            (rows.start + offset, neighbour_id, score)
            for offset, neighbour_id, score in search.nearest()
        )


def _prune_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> np.ndarray:
    """Return the row indices left after dropping duplicate vectors that cannot be in any query's top ``k``.

    A query selects at most ``k`` copies of a vector, lowest id first, after skipping those with its own id.
    """
    vector_bytes = (
        np.ascontiguousarray(vectors)
        .view(f"V{vectors.shape[1] * vectors.itemsize}")
        .ravel()
    )
    group_ids = np.unique(vector_bytes, return_inverse=True)[1]
    order = np.lexsort((ids, group_ids))
    is_redundant = (group_ids[order[k:]] == group_ids[order[:-k]]) & (
        ids[order[k:]] == ids[order[:-k]]
    )
    order = np.delete(order, k + np.flatnonzero(is_redundant))
    return np.sort(
        np.delete(
            order,
            2 * k
            + np.flatnonzero(group_ids[order[2 * k :]] == group_ids[order[: -2 * k]]),
        )
    )


def _quantized_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute integer dot products in the narrowest exact float dtype, since NumPy has no fast integer matmul."""
    dtype = (
        np.float32 if left.shape[1] * _MAX_QUANTIZED_VALUE**2 < 2**24 else np.float64
    )
    return left.astype(dtype) @ right.astype(dtype).T


def _cosine_similarities(
    left: VectorBlock, rows: np.ndarray, right: VectorBlock, columns: np.ndarray
) -> np.ndarray:
    """Compute each pair's cosine similarity independently, so identical vectors score the same in any tile."""
    dot_products = np.empty(len(rows))
    batch_size = max(_MAX_BATCH_VALUES // left.values.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        dot_products[batch] = (
            left.values[rows[batch]] * right.values[columns[batch]]
        ).sum(axis=1)
    return dot_products / (left.norms[rows] * right.norms[columns])
