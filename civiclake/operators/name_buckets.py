"""Recursively split buckets of names to reduce pairwise comparisons without losing any similar pair.

The members of a bucket share a signature of one or more trigrams. If a member must share n more of its m remaining
trigrams, then by the pigeonhole principle any m - n + 1 of them include a shared one. An oversized bucket is therefore
replaced by one child bucket per trigram in that prefix, so signatures grow only as far as the data requires. Trigrams
are ordered rarest first *within the bucket*, so those of a word common to all members sort last and are never used.

This code runs on executors. The module is pickled by value, so executors need its dependencies but not this package.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Accumulator, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Loosens bounds so that floating-point error never rejects a valid candidate.
FLOAT_TOLERANCE = 1e-9
# A bucket is oversized if it has more than this many pairs per member.
PAIRS_PER_MEMBER = 4
_AT_ONCE = 1 << 20


class _Members(NamedTuple):
    """Bucket memberships as parallel arrays.

    The row at index `name` belongs to `bucket` and must share `need` more of `tokens[first:end]` with a match.
    """

    bucket: np.ndarray
    side: np.ndarray
    name: np.ndarray
    need: np.ndarray
    first: np.ndarray
    end: np.ndarray

    def take(self, mask: np.ndarray) -> "_Members":
        return _Members(*(column[mask] for column in self))


def candidate_pairs(
    batches: Iterator[pa.RecordBatch],
    near_misses: bool,
    comparisons: Accumulator | None,
) -> Iterator[pa.RecordBatch]:
    """Yield the (`id`, `other_id`) pairs whose sketch-based similarity bound reaches the probe name's `floor`.

    The input must be sorted by `bucket`. With `near_misses`, each name's pair with the highest bound is also yielded,
    even if it is below the threshold.
    """
    for batch in _align_batches_to_buckets(batches):
        ids, side, size, threshold, *sketch = (
            batch[column].to_numpy()
            for column in ("id", "side", "size", "floor", "low_bits", "high_bits")
        )
        lengths = batch["rest"].value_lengths().to_numpy()
        min_overlap = np.ceil(size * (threshold - FLOAT_TOLERANCE)).astype(int) - 1
        ends = np.cumsum(lengths)
        members = _Members(
            batch["bucket"].to_numpy(),
            side,
            np.arange(len(ids)),
            min_overlap,
            ends - lengths,
            ends,
        )
        for leaf_members in _split_large_buckets(
            members, pd.factorize(batch["rest"].flatten().to_numpy())[0]
        ):
            for left, right in _generate_candidate_pairs(leaf_members):
                if comparisons:
                    comparisons.add(len(left))
                hamming_dist = sum(
                    np.bitwise_count((bits[left] ^ bits[right]).view(np.uint64))
                    for bits in sketch
                )
                upper_bound = (size[left] + size[right] - hamming_dist) / (
                    size[left] + size[right] + hamming_dist
                )
                is_candidate = upper_bound >= threshold[left] - FLOAT_TOLERANCE
                if near_misses:
                    is_candidate[pd.Series(upper_bound).groupby(left).idxmax()] = True
                yield pa.record_batch(
                    {
                        "id": ids[left[is_candidate]],
                        "other_id": ids[right[is_candidate]],
                    }
                )


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        last_bucket_start = int(buckets.searchsorted(buckets[-1]))
        if last_bucket_start or (
            pending and pending[0]["bucket"][0].as_py() != buckets[0]
        ):
            yield pa.concat_batches([*pending, batch[:last_bucket_start]])
            pending = []
        pending.append(batch[last_bucket_start:])
    if pending:
        yield pa.concat_batches(pending)


def _split_large_buckets(members: _Members, tokens: np.ndarray) -> Iterator[_Members]:
    """Yield the buckets to compare exhaustively: those not oversized, or whose pair count a split would not halve."""
    members = members._replace(bucket=pd.factorize(members.bucket)[0])
    sizes = _count_bucket_members(members.bucket, members.side)
    is_oversized = sizes.prod(axis=1) > PAIRS_PER_MEMBER * sizes.sum(axis=1)
    yield members.take(~is_oversized[members.bucket])
    chunk_ids = (
        np.cumsum(
            np.bincount(members.bucket, members.end - members.first) * is_oversized
        )
        // _AT_ONCE
    )
    for chunk_id in np.unique(chunk_ids[is_oversized]):
        parents = members.take((is_oversized & (chunk_ids == chunk_id))[members.bucket])
        children, child_tokens, parent_buckets = _build_child_buckets(parents, tokens)
        pair_counts = _count_bucket_members(children.bucket, children.side)[
            children.bucket, 1 - children.side
        ]
        should_split = np.bincount(
            parent_buckets, pair_counts, len(sizes)
        ) <= sizes.prod(axis=1)
        # Names that already meet their required overlap may share no child bucket, so compare them in the parent.
        yield parents.take(~should_split[parents.bucket] | (parents.need <= 0))
        yield from _split_large_buckets(
            children.take(should_split[parent_buckets] & (pair_counts > 0)),
            child_tokens,
        )


def _build_child_buckets(
    parents: _Members, tokens: np.ndarray
) -> tuple[_Members, np.ndarray, np.ndarray]:
    """Extend each signature by one token and return the child members, their token array and their parent buckets."""
    lengths = parents.end - parents.first
    member_idx, offsets = _explode_indices(lengths)
    member_tokens = tokens[parents.first[member_idx] + offsets]
    side = parents.side[member_idx]
    child_buckets = pd.factorize(parents.bucket[member_idx] << 32 | member_tokens)[0]
    frequency_rank = np.argsort(
        np.argsort(_count_bucket_members(child_buckets, side).prod(axis=1))
    )
    order = np.argsort(member_idx << 32 | frequency_rank[child_buckets])
    prefix_idx = np.flatnonzero(offsets <= (lengths - parents.need)[member_idx])
    member_idx = member_idx[prefix_idx]
    inherited = (
        side[prefix_idx],
        parents.name[member_idx],
        parents.need[member_idx] - 1,
    )
    children = _Members(
        child_buckets[order[prefix_idx]],
        *inherited,
        prefix_idx + 1,
        np.cumsum(lengths)[member_idx]
    )
    return children, member_tokens[order], parents.bucket[member_idx]


def _generate_candidate_pairs(
    members: _Members,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the cross product of each bucket's two sides, in chunks of about `_AT_ONCE` pairs."""
    left, right = (members.take(members.side == side) for side in (0, 1))
    counts = _count_bucket_members(members.bucket, members.side)[:, 1]
    right_rows = right.name[np.argsort(right.bucket)]
    starts = (np.cumsum(counts) - counts)[left.bucket]
    pair_counts = counts[left.bucket]
    split_points = np.flatnonzero(np.diff(np.cumsum(pair_counts) // _AT_ONCE)) + 1
    for chunk in np.split(np.arange(len(pair_counts)), split_points):
        left_idx, offsets = _explode_indices(pair_counts[chunk])
        yield left.name[chunk][left_idx], right_rows[starts[chunk][left_idx] + offsets]


def _count_bucket_members(buckets: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Return the member count per bucket and side, with shape (number of buckets, 2)."""
    return np.bincount(
        2 * buckets + sides, minlength=2 * buckets.max(initial=-1) + 2
    ).reshape(-1, 2)


def _explode_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's list index and its offset within that list."""
    list_idx = np.repeat(np.arange(len(lengths)), lengths)
    return list_idx, np.arange(len(list_idx)) - (np.cumsum(lengths) - lengths)[list_idx]
