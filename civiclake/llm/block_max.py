"""Exact nearest-neighbour search over sparse vectors, using a block-max inverted index.

Based on Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011). All posting lists share the
same block boundaries, so the block maxima of a query's terms sum to an upper bound on the score of every row in a
block. A query scores blocks in descending order of upper bound and prunes those bounded below its k-th best score.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from civiclake.llm.arrays import (
    bounded_slices,
    ragged_arange,
    lengths_to_offsets,
    is_run_start,
)

# Queries are batched so that their posting lists hold at most this many postings in total.
_POSTINGS_PER_BATCH = 1 << 21
# Each round multiplies the block limit by this factor and prunes with the score threshold raised by earlier rounds.
_BATCH_GROWTH_FACTOR = 4


class Sparse(NamedTuple):
    """The positive entries of a sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def stack(cls, *parts: "Sparse") -> "Sparse":
        empty = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return cls(*map(np.concatenate, zip(empty, *parts)))

    def take(self, indexer) -> "Sparse":
        return Sparse(*(array[indexer] for array in self))


@dataclass(frozen=True)
class BlockMaxIndex:
    """Postings sorted by column and row. A *run* is the segment of a column's posting list within one block of rows."""

    block_rows: int
    rows: np.ndarray
    values: np.ndarray
    run_offsets: np.ndarray
    run_blocks: np.ndarray
    run_maxima: np.ndarray
    column_runs: np.ndarray

    @classmethod
    def of(cls, vectors: Sparse, width: int, block_rows: int = 32) -> "BlockMaxIndex":
        """Build an index over `vectors`. The upper bounds are tightest when similar vectors are in adjacent rows."""
        rows, columns, values = vectors.take(
            np.lexsort((vectors.rows, vectors.columns))
        )
        run_starts = np.flatnonzero(is_run_start(columns, rows // block_rows))
        return cls(
            block_rows,
            rows.astype(np.int32),
            values,
            run_offsets=np.append(run_starts, len(rows)),
            run_blocks=rows[run_starts] // block_rows,
            run_maxima=np.maximum.reduceat(values, run_starts),
            column_runs=columns[run_starts].searchsorted(np.arange(width + 1)),
        )

    def nearest(self, queries: Sparse, k: int) -> Sparse:
        """Return each query's top `k` positive dot products as (query, indexed row, score), best first, ties by row."""
        n_blocks = int(self.run_blocks.max(initial=0)) + 1
        query_offsets = np.append(
            np.flatnonzero(is_run_start(queries.rows)), len(queries.rows)
        )
        posting_ranges = self.run_offsets[
            self.column_runs[[queries.columns, queries.columns + 1]]
        ]
        cost_offsets = lengths_to_offsets(posting_ranges[1] - posting_ranges[0])[
            query_offsets
        ] + n_blocks * np.arange(len(query_offsets))
        batches = (
            slice(query_offsets[span.start], query_offsets[span.stop])
            for span in bounded_slices(cost_offsets, _POSTINGS_PER_BATCH)
        )
        return Sparse.stack(
            *(self._search(queries.take(batch), k, n_blocks) for batch in batches)
        )

    def _search(self, queries: Sparse, k: int, n_blocks: int) -> Sparse:
        """Run the top-k search for one batch of queries. A *cell* is a (query, block) pair."""
        query_ids, query_idx = np.unique(queries.rows, return_inverse=True)
        term_idx, runs = _expand_ranges(self.column_runs, queries.columns)
        cells = query_idx[term_idx] * n_blocks + self.run_blocks[runs]
        weights = queries.values[term_idx]
        upper_bounds = np.bincount(
            cells, weights * self.run_maxima[runs], len(query_ids) * n_blocks
        ).reshape(-1, n_blocks)
        block_ranks = np.argsort(np.argsort(-upper_bounds, axis=1), axis=1)
        top_k = Sparse.stack()
        thresholds = np.full(len(query_ids), np.finfo(float).tiny)
        block_limit = 1
        while (
            cell_mask := (upper_bounds >= thresholds[:, None])
            & (block_ranks < block_limit)
        ).any():
            run_mask = cell_mask.ravel()[cells]
            candidates = self.score_cells(
                cells[run_mask], runs[run_mask], weights[run_mask], n_blocks
            )
            top_k = Sparse.stack(
                top_k, candidates.take(candidates.values >= thresholds[candidates.rows])
            )
            ranks = ragged_arange(np.bincount(top_k.rows))
            top_k = top_k.take(np.lexsort((top_k.columns, -top_k.values, top_k.rows)))
            thresholds[top_k.rows[ranks == k - 1]] = top_k.values[ranks == k - 1]
            top_k, upper_bounds[cell_mask], block_limit = (
                top_k.take(ranks < k),
                0,
                block_limit * _BATCH_GROWTH_FACTOR,
            )
        return top_k._replace(rows=query_ids[top_k.rows])

    def score_cells(
        self, cells: np.ndarray, runs: np.ndarray, weights: np.ndarray, n_blocks: int
    ) -> Sparse:
        """Compute the dot product of each cell's query with every row in its block, using the cell's runs.

        Terms are summed in the same order as for the upper bounds, so rounding never pushes a score above its bound.
        """
        unique_cells, cell_idx = np.unique(cells, return_inverse=True)
        run_idx, postings = _expand_ranges(self.run_offsets, runs)
        score_idx = (
            cell_idx[run_idx] * self.block_rows + self.rows[postings] % self.block_rows
        )
        scores = np.bincount(score_idx, weights[run_idx] * self.values[postings])
        cell_idx, row_in_block = np.divmod(np.arange(len(scores)), self.block_rows)
        query_idx, blocks = np.divmod(unique_cells[cell_idx], n_blocks)
        return Sparse(query_idx, blocks * self.block_rows + row_in_block, scores)


def _expand_ranges(
    offsets: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the offset ranges of `items`, returning each element's index into `items` and its absolute position."""
    lengths = offsets[items + 1] - offsets[items]
    item_idx = np.repeat(np.arange(len(items)), lengths)
    return item_idx, offsets[items][item_idx] + ragged_arange(lengths)
