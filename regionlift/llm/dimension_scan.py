"""Top-k scan of one vector shard for one batch of queries, with early pruning of candidates.

After a random rotation, the leading dimensions of a difference vector are a representative sample of its norm.
A candidate is pruned once its partial distance rejects the hypothesis that it is in the query's current top k. See
Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search" (2023), and for the column-block
layout Kuffo, Krippner and Boncz, "PDX: A Data Layout for Vector Similarity Search" (2025).

Inner products are converted to distances between unit vectors using <q, x> = |q| |x| (1 - d^2 / 2).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Below this fraction of unpruned pairs, gathering them individually is cheaper than a dense matrix product.
_SPARSE_THRESHOLD = 0.2
_ROUNDING_TOLERANCE = 1e-5
_ELEMENTS_PER_CHUNK = 1 << 20


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert numeric lists to the rows of a float64 matrix, zero-padded or truncated to `dimensions`."""
    vectors = pc.list_slice(vectors, 0, dimensions)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = pc.list_flatten(vectors)
    return matrix


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(matrix.dtype).tiny
    )
    return (matrix / norms).astype(np.float32)


@dataclass(frozen=True)
class VectorBatch:
    """A batch of original vectors, with their rotated unit vectors stored in column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: list[np.ndarray]


def build_column_blocks(
    matrix: np.ndarray, rotation: np.ndarray, block_width: int
) -> list[np.ndarray]:
    unit_vectors = normalise_rows(matrix)
    return [
        unit_vectors @ rotation[:, start : start + block_width]
        for start in range(0, len(rotation), block_width)
    ]


def compute_critical_ratios(
    dimensions: int, block_width: int, significance: float
) -> list[float]:
    """Return, per block, the ratio of partial to total squared distance exceeded with probability `significance`.

    The ratio for m of D rotated dimensions follows a beta distribution with parameters m/2 and (D - m)/2.
    """
    grid = np.linspace(0, 1, 10_001)[1:-1]
    ratios = []
    for scanned_dims in range(block_width, dimensions, block_width):
        log_density = (scanned_dims / 2 - 1) * np.log(grid) + (
            (dimensions - scanned_dims) / 2 - 1
        ) * np.log1p(-grid)
        cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
        ratios.append(
            float(
                grid[
                    np.searchsorted(
                        cumulative_mass, (1 - significance) * cumulative_mass[-1]
                    )
                ]
                + grid[0]
            )
        )
    return [*ratios, 1.0]


def _pairwise_row_sums(
    operation,
    left: np.ndarray,
    rows: np.ndarray,
    right: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    """Compute the row sums of `operation(left[rows], right[columns])` in chunks to bound memory use."""
    chunk_size = max(_ELEMENTS_PER_CHUNK // left.shape[1], 1)
    chunks = (
        slice(start, start + chunk_size)
        for start in range(0, max(len(rows), 1), chunk_size)
    )
    return np.concatenate(
        [
            operation(left[rows[chunk]], right[columns[chunk]]).sum(axis=1)
            for chunk in chunks
        ]
    )


class TopKScanner:
    """Tracks the top `k` candidates for each query across the batches scanned so far."""

    def __init__(self, queries: VectorBatch, k: int, critical_ratios: list[float]):
        self._queries = queries
        self._shares = critical_ratios
        self._norms = np.linalg.norm(queries.originals, axis=1)
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros((len(queries.ids), k), np.int64)
        self.fully_compared = 0

    def visit(self, batch: VectorBatch, query_indexes: np.ndarray) -> None:
        """Score a batch of candidates against the queries at `query_indexes` and update their top k."""
        rows, columns = self._survivors(batch, query_indexes)
        self.fully_compared += len(rows)
        scores = _pairwise_row_sums(
            np.multiply, self._queries.originals, rows, batch.originals, columns
        )
        is_eligible = (scores >= self.scores[rows, -1]) & (
            batch.ids[columns] != self._queries.ids[rows]
        )
        self._admit(
            rows[is_eligible], batch.ids[columns[is_eligible]], scores[is_eligible]
        )

    def _survivors(
        self, batch: VectorBatch, query_indexes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indexes of the (query, candidate) pairs that pass every pruning test."""
        norm_products = np.maximum(
            np.outer(
                self._norms[query_indexes], np.linalg.norm(batch.originals, axis=1)
            ),
            1e-300,
        )
        max_sq_dist = np.clip(
            2 - 2 * self.scores[query_indexes, -1:] / norm_products, -1, 1e30
        ).astype(np.float32)
        partial_sq_dist = np.zeros_like(max_sq_dist)
        is_active = np.ones(max_sq_dist.shape, bool)
        block_iter = zip(self._queries.blocks, batch.blocks, self._shares)
        for query_block, candidate_block, ratio in block_iter:
            query_block = query_block[query_indexes]
            partial_sq_dist += (
                np.square(query_block).sum(axis=1)[:, None]
                + np.square(candidate_block).sum(axis=1)
                - 2 * query_block @ candidate_block.T
            )
            is_active &= partial_sq_dist <= ratio * max_sq_dist + _ROUNDING_TOLERANCE
            if np.count_nonzero(is_active) < _SPARSE_THRESHOLD * is_active.size:
                break

        rows, columns = np.nonzero(is_active)
        rows = query_indexes[rows]
        partial_sq_dist = partial_sq_dist[is_active]
        max_sq_dist = max_sq_dist[is_active]
        for query_block, candidate_block, ratio in block_iter:
            partial_sq_dist += _pairwise_row_sums(
                lambda a, b: np.square(a - b),
                query_block,
                rows,
                candidate_block,
                columns,
            )
            is_active = partial_sq_dist <= ratio * max_sq_dist + _ROUNDING_TOLERANCE
            rows = rows[is_active]
            columns = columns[is_active]
            partial_sq_dist = partial_sq_dist[is_active]
            max_sq_dist = max_sq_dist[is_active]
        return rows, columns

    def _admit(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        affected_rows = np.unique(rows)
        k = self.ids.shape[1]
        rows = np.append(np.repeat(affected_rows, k), rows)
        ids = np.append(self.ids[affected_rows], ids)
        scores = np.append(self.scores[affected_rows], scores)
        order = np.lexsort((ids, -scores, rows))
        top_k = order[
            np.searchsorted(rows[order], affected_rows)[:, None] + np.arange(k)
        ]
        self.ids[affected_rows], self.scores[affected_rows] = ids[top_k], scores[top_k]

    def results(self) -> pa.Table:
        rows, ranks = np.nonzero(self.scores > -np.inf)
        matches = {"vec_id": self.ids[rows, ranks], "score": self.scores[rows, ranks]}
        return pa.table({"query_id": self._queries.ids[rows], **matches})
