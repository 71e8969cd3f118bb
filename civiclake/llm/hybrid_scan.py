"""Top-k retrieval over one inverted index segment, combining term-at-a-time and document-at-a-time evaluation.

Based on Fontoura et al., "Evaluation strategies for top-k queries over memory-resident inverted indexes" (2011). Short
posting lists do not benefit from skipping, so they are summed term-at-a-time into accumulators. These then act as one
more posting list, with a tight upper bound, in a document-at-a-time MaxScore traversal that skips through long lists.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Documents are processed in windows, and each window raises the score threshold for the next.
_FIRST_WINDOW, _WINDOW_GROWTH = 256, 4


class PostingCursor(NamedTuple):
    """A posting list sorted by document. Adds `weight * impacts[n]`, at most `bound`, to the score of `docs[n]`."""

    docs: np.ndarray
    impacts: np.ndarray
    weight: int
    bound: int

    def between(self, start: int, end: int) -> np.ndarray:
        return self.docs[slice(*self.docs.searchsorted((start, end)))]

    def skip_to(self, docs: np.ndarray) -> np.ndarray:
        """Return this list's score contribution to each of `docs`, skipping the postings in between."""
        positions = self.docs[:-1].searchsorted(docs)
        return self.impacts[positions] * (self.docs[positions] == docs) * self.weight


def merge_posting_lists(
    posting_lists: Sequence[PostingCursor], n_docs: int
) -> PostingCursor:
    """Merge posting lists into one by summing their weighted impacts per document."""
    scores = np.zeros(n_docs, np.int64)
    for docs, impacts, weight, _ in posting_lists:
        scores[docs] += impacts * weight
    docs = np.flatnonzero(scores)
    return PostingCursor(docs, scores[docs], 1, int(scores.max()))


def find_top_documents(
    posting_lists: Sequence[PostingCursor],
    n_docs: int,
    top_scores: np.ndarray,
    short_list: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `len(top_scores)` documents that qualify for the running top k, and their scores.

    Ties go to the earlier document. `top_scores` is sorted ascending, starts as zeros, and is updated in place. Lists
    with at most `short_list` postings are evaluated term-at-a-time.
    """
    accumulators = merge_posting_lists(
        [cursor for cursor in posting_lists if len(cursor.docs) <= short_list], n_docs
    )
    cursors = [
        accumulators,
        *(cursor for cursor in posting_lists if len(cursor.docs) > short_list),
    ]
    cursors = sorted(
        (cursor for cursor in cursors if cursor.bound), key=lambda cursor: cursor.bound
    )
    cumulative_bounds = np.cumsum([cursor.bound for cursor in cursors])
    hits = [(np.zeros(0, np.int64),) * 2]
    for window in _iter_doc_windows(n_docs):
        threshold = max(top_scores[0], 1)
        # Non-essential lists cannot reach the threshold even combined, so only essential lists generate candidates.
        essential = cursors[cumulative_bounds.searchsorted(threshold) :]
        if not essential:
            break
        docs = np.unique(
            np.concatenate([cursor.between(*window) for cursor in essential])
        )
        scores = np.zeros(len(docs), np.int64)
        for cursor, cumulative_bound in zip(
            reversed(cursors), reversed(cumulative_bounds)
        ):
            scores += cursor.skip_to(docs)
            is_candidate = scores >= threshold - (cumulative_bound - cursor.bound)
            docs = docs[is_candidate]
            scores = scores[is_candidate]
            if not len(docs):
                break
        hits.append((docs, scores))
        top_scores[:] = np.sort(np.concatenate((top_scores, scores)))[
            -len(top_scores) :
        ]
    docs, scores = map(np.concatenate, zip(*hits))
    top_indices = np.argsort(-scores, kind="stable")[
        : min(len(top_scores), np.count_nonzero(scores >= top_scores[0]))
    ]
    return docs[top_indices], scores[top_indices]


def _iter_doc_windows(n_docs: int) -> Iterator[tuple[int, int]]:
    start, size = 0, _FIRST_WINDOW
    while start < n_docs:
        yield start, start + size
        start, size = start + size, size * _WINDOW_GROWTH
