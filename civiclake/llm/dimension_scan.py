"""Scan one tile of an inverted list, pruning candidates early based on their leading dimensions.

Based on Gao and Long, "High-dimensional approximate nearest neighbor search: with reliable and efficient distance
comparison operations" (2023). A candidate exceeds a score only if its unit vector is within some radius of the query's.
Under a random rotation, the fraction of a squared distance in the first d of D dimensions follows Beta(d/2, (D-d)/2).
A partial distance above a high quantile of that distribution therefore rejects the hypothesis that the candidate is
within the radius.
"""

from typing import NamedTuple

import numpy as np

from civiclake.llm.arrays import ragged_arange

# Candidates are processed in chunks of this size, and each chunk raises the score threshold for the next.
_STRIP_SIZE = 256
# Below this fraction of remaining pairs, per-pair dot products are cheaper than a dense matrix product.
_SPARSE_THRESHOLD = 1 / 16
# Conservative bound on the error of a cosine computed in single precision.
_TOLERANCE = 1e-4


class Rotated(NamedTuple):
    """Vectors stored as their norms and rotated unit vectors, the latter split into column blocks."""

    norms: np.ndarray
    blocks: list[np.ndarray]

    def take(self, rows: slice) -> "Rotated":
        return Rotated(self.norms[rows], [block[rows] for block in self.blocks])


def compute_critical_ratios(block_ends: list[int], significance: float) -> list[float]:
    """Return, per block end, the partial-to-full squared distance ratio exceeded with probability `significance`."""
    grid = (np.arange(20_000) + 0.5) / 20_000
    ratios = []
    for n_dims in block_ends[:-1]:
        log_density = (n_dims / 2 - 1) * np.log(grid) + (
            (block_ends[-1] - n_dims) / 2 - 1
        ) * np.log1p(-grid)
        cdf = np.cumsum(np.exp(log_density - log_density.max()))
        ratios.append(
            (np.searchsorted(cdf, (1 - significance) * cdf[-1]) + 1) / len(grid)
        )
    return [*ratios, 1.0]


def prune_pairs(
    queries: Rotated,
    candidates: Rotated,
    min_scores: np.ndarray,
    critical_ratios: list[float],
    allowed: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `allowed` pairs that pass every test against their query's minimum score, and the cosines.

    Cosines are only valid for the pairs that pass.
    """
    sq_radius = 2 - 2 * min_scores[:, None] / np.outer(queries.norms, candidates.norms)
    sq_radius = np.clip(sq_radius, -1, 8).astype(np.float32)
    sq_radius[min_scores == -np.inf] = np.inf
    active = allowed.copy()
    cosines = np.zeros(allowed.shape, np.float32)
    query_sq_norms = 0
    candidate_sq_norms = 0
    for query_block, candidate_block, ratio in zip(
        queries.blocks, candidates.blocks, critical_ratios
    ):
        if np.count_nonzero(active) > _SPARSE_THRESHOLD * active.size:
            cosines += query_block @ candidate_block.T
        else:
            rows, columns = np.nonzero(active)
            cosines[rows, columns] += np.einsum(
                "ij,ij->i", query_block[rows], candidate_block[columns]
            )
        query_sq_norms += np.square(query_block).sum(axis=1, keepdims=True)
        candidate_sq_norms += np.square(candidate_block).sum(axis=1)
        active &= (
            query_sq_norms + candidate_sq_norms - 2 * cosines
            <= np.float32(ratio) * sq_radius + _TOLERANCE
        )
    return active, cosines


def select_top_k_candidates(
    queries: Rotated,
    candidates: Rotated,
    min_scores: np.ndarray,
    critical_ratios: list[float],
    allowed: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) indices that may be in a query's top `k` and reach its minimum score."""
    top_scores = np.tile(min_scores[:, None], k)
    chunk_results = []
    for start in range(0, allowed.shape[1], _STRIP_SIZE):
        chunk = slice(start, start + _STRIP_SIZE)
        active, cosines = prune_pairs(
            queries,
            candidates.take(chunk),
            top_scores[:, 0],
            critical_ratios,
            allowed[:, chunk],
        )
        rows, columns = np.nonzero(active)
        cosines = cosines[rows, columns]
        norm_products = queries.norms[rows] * candidates.norms[start + columns]
        chunk_results.append(
            (rows, start + columns, (cosines + _TOLERANCE) * norm_products)
        )
        counts_per_query = np.bincount(rows, minlength=len(top_scores))
        lower_bounds = np.full((len(top_scores), counts_per_query.max()), -np.inf)
        lower_bounds[rows, ragged_arange(counts_per_query)] = (
            cosines - _TOLERANCE
        ) * norm_products
        top_scores = np.partition(np.hstack((top_scores, lower_bounds)), -k, axis=1)[
            :, -k:
        ]
    rows, columns, upper_bounds = map(np.concatenate, zip(*chunk_results))
    keep_mask = upper_bounds >= top_scores[rows, 0]
    return rows[keep_mask], columns[keep_mask]


def exact_scores(
    queries: np.ndarray, candidates: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products, summing in dimension order so that equal vectors get identical scores in every task."""
    scores = np.zeros(len(rows))
    for query_values, candidate_values in zip(queries.T.copy(), candidates.T.copy()):
        scores += query_values[rows] * candidate_values[columns]
    return scores
