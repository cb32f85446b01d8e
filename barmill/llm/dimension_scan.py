"""Compare queries with the vectors of an inverted list, scanning as few dimensions as possible.

A vector x scores at least t for a query q if and only if |q - x|^2 <= |q|^2 + |x|^2 - 2t. After a
random rotation, the fraction of a squared distance that lies in the first d of D dimensions follows
Beta(d/2, (D - d)/2). A pair is pruned when its partial distance is too large under that distribution.
"""

import numpy as np
import pyarrow as pa

BLOCK_DIMENSIONS = 16
# Rejection threshold in standard deviations; about one pair in a thousand is wrongly pruned.
SIGNIFICANCE_THRESHOLD = 3.5
ROUNDING_TOLERANCE = 1e-9
PAIRS_PER_CHUNK = 1 << 13
# Above this fraction of remaining pairs, a dense matrix product is faster than indexing each pair.
DENSE_THRESHOLD = 0.5


def as_matrix(column: pa.Array | pa.ChunkedArray, n_dimensions: int) -> np.ndarray:
    """Convert a list column to a matrix of doubles, zero-padding shorter lists."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    matrix = np.zeros((len(lists), n_dimensions))
    matrix[np.arange(n_dimensions) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten()
    )
    return matrix


def to_column_blocks(vectors: np.ndarray, rotation: np.ndarray) -> list[np.ndarray]:
    """Rotate the vectors and return one contiguous matrix per BLOCK_DIMENSIONS dimensions."""
    starts = range(0, len(rotation), BLOCK_DIMENSIONS)
    return [vectors @ rotation[:, start : start + BLOCK_DIMENSIONS] for start in starts]


def prune_candidate_pairs(
    queries: list[np.ndarray],
    vectors: list[np.ndarray],
    min_scores: np.ndarray,
    exact: bool = False,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the query and vector indices of the pairs that may reach the per-query `min_scores`.

    `queries` and `vectors` are column blocks. The third return value is the number of dimensions
    scanned across all pairs. If `exact`, a pair is pruned only when its partial distance alone is
    too large, so there are no false negatives.
    """
    sq_norms = sum(map(_squared_norms, queries))[:, None] + sum(
        map(_squared_norms, vectors)
    )
    sq_radius = sq_norms * (1 + ROUNDING_TOLERANCE) - 2 * min_scores[:, None]
    cumulative_dims = np.cumsum([block.shape[1] for block in vectors])
    fraction = (
        np.ones(len(cumulative_dims))
        if exact
        else cumulative_dims / cumulative_dims[-1]
    )
    stddev = np.sqrt(2 * fraction * (1 - fraction) / (cumulative_dims[-1] + 2))
    blocks = zip(
        queries,
        vectors,
        np.minimum(fraction + SIGNIFICANCE_THRESHOLD * stddev, 1),
        strict=True,
    )

    partial_dist = np.zeros(sq_radius.shape)
    active = np.ones(sq_radius.shape, bool)
    n_scanned = 0
    for query_block, vector_block, bound in blocks:
        partial_dist += -2 * query_block @ vector_block.T
        partial_dist += _squared_norms(query_block)[:, None] + _squared_norms(
            vector_block
        )
        active &= partial_dist <= bound * sq_radius
        n_scanned += active.size * query_block.shape[1]
        if np.count_nonzero(active) < DENSE_THRESHOLD * active.size:
            break
    query_idx, vector_idx = np.nonzero(active)
    partial_dist = partial_dist[active]
    sq_radius = sq_radius[active]
    for query_block, vector_block, bound in blocks:
        partial_dist += _squared_norms(
            query_block[query_idx] - vector_block[vector_idx]
        )
        active = partial_dist <= bound * sq_radius
        n_scanned += active.size * query_block.shape[1]
        query_idx = query_idx[active]
        vector_idx = vector_idx[active]
        partial_dist = partial_dist[active]
        sq_radius = sq_radius[active]
    return query_idx, vector_idx, n_scanned


class TopKNeighbours:
    """Running top-k vectors for each query in a batch, ranked by exact score and then by id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self._query_ids = query_ids
        self._queries = queries
        self._scores = np.full((len(queries), k), -np.inf)
        self._ids = np.zeros((len(queries), k), np.int64)

    @property
    def needed(self) -> np.ndarray:
        """The minimum score a vector needs to enter each query's top k."""
        return self._scores[:, -1]

    def offer(
        self,
        query_idx: np.ndarray,
        vector_idx: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        """Score the given (query, vector) index pairs and update the top k, excluding self-matches."""
        k = self._scores.shape[1]
        for start in range(0, len(query_idx), PAIRS_PER_CHUNK):
            query_rows = query_idx[start : start + PAIRS_PER_CHUNK]
            vector_rows = vector_idx[start : start + PAIRS_PER_CHUNK]
            # Unlike a matrix product, this gives equal vectors identical scores in any position.
            scores = (self._queries[query_rows] * vectors[vector_rows]).sum(axis=1)
            eligible = (scores >= self.needed[query_rows]) & (
                ids[vector_rows] != self._query_ids[query_rows]
            )
            affected_queries = np.unique(query_rows[eligible])
            all_query_rows = np.append(
                np.repeat(affected_queries, k), query_rows[eligible]
            )
            all_scores = np.append(self._scores[affected_queries], scores[eligible])
            all_ids = np.append(self._ids[affected_queries], ids[vector_rows[eligible]])
            order = np.lexsort((all_ids, -all_scores, all_query_rows))
            top_k = order[
                np.searchsorted(all_query_rows[order], affected_queries)[:, None]
                + np.arange(k)
            ]
            self._scores[affected_queries], self._ids[affected_queries] = (
                all_scores[top_k],
                all_ids[top_k],
            )

    def table(self, query_keys: np.ndarray) -> pa.Table:
        """Return the neighbours found as a table of query_id, query_key, vec_id and score."""
        filled_idx = np.nonzero(self._scores > -np.inf)
        return pa.table(
            {
                "query_id": self._query_ids[filled_idx[0]],
                "query_key": query_keys[filled_idx[0]],
                "vec_id": self._ids[filled_idx],
                "score": self._scores[filled_idx],
            }
        )


def _squared_norms(block: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", block, block)
