"""Python kernels that run on executors, on data that Spark has already partitioned and bounded.

The module is pickled by value, so executors need numpy and pandas but not this package.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PATH_SEGMENT_COLUMNS = ("step", "previous", "length", "least", "least_at")


def label_arcs(
    batches: Iterator[pd.DataFrame], seed: int, max_arcs: int
) -> Iterator[pd.DataFrame]:
    """Label each node with the `root` of its connected component within a chunk of (node, other) arcs.

    About `max_arcs` arcs are held in memory at a time, regardless of partition size.
    """
    return (
        _label_chunk_components(arcs, seed) for arcs in _iter_chunks(batches, max_arcs)
    )


def _iter_chunks(
    batches: Iterator[pd.DataFrame], max_rows: int
) -> Iterator[pd.DataFrame]:
    buffer, row_count = [], 0
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            buffer.append(batch.iloc[start : start + max_rows])
            row_count += len(buffer[-1])
            if row_count >= max_rows:
                yield pd.concat(buffer)
                buffer, row_count = [], 0
    if buffer:
        yield pd.concat(buffer)


def _label_chunk_components(arcs: pd.DataFrame, seed: int) -> pd.DataFrame:
    codes, nodes = pd.factorize(
        np.concatenate([arcs["node"].to_numpy(), arcs["other"].to_numpy()])
    )
    # Every task ranks nodes by the same seeded hash, so overlapping components tend to choose the same root.
    rank_order = np.argsort(
        pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
    )
    nodes = nodes[rank_order]
    endpoints = np.argsort(rank_order)[codes].reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pd.DataFrame({"node": nodes, "root": nodes[root]})


def merge_path_segments(
    batches: Iterator[pd.DataFrame], max_rows: int
) -> Iterator[pd.DataFrame]:
    """Merge consecutive segments of cycles by pointer jumping, in chunks of about `max_rows` rows.

    A segment is identified by its last `step`. It has a `previous` segment, a `length`, and a minimum step `least` at
    offset `least_at`. Each row is returned with the id of its merged segment (`joined`), its offset in that segment
    (`place`), and those four values for the merged segment. A cycle contained in one chunk is its own `joined_previous`.
    """
    for chunk in _iter_chunks(batches, max_rows):
        step, previous, length, min_step, min_offset = (
            chunk[column].to_numpy() for column in PATH_SEGMENT_COLUMNS
        )
        row_idx = np.arange(len(chunk))
        prev_idx = pd.Index(step).get_indexer(previous)
        ancestor_idx = np.where(prev_idx < 0, row_idx, prev_idx)
        running_min = min_step
        for _ in range(len(chunk).bit_length()):
            ancestor_idx, running_min = ancestor_idx[ancestor_idx], np.minimum(
                running_min, running_min[ancestor_idx]
            )
        # A complete cycle has no head, so break it at the segment containing its minimum step.
        is_head = (prev_idx < 0) | (
            (prev_idx[ancestor_idx] >= 0) & (running_min == min_step)
        )
        head_idx = np.where(is_head, row_idx, prev_idx)
        offset = np.where(is_head, 0, length[prev_idx])
        for _ in range(len(chunk).bit_length()):
            head_idx, offset = head_idx[head_idx], offset + offset[head_idx]
        tail_idx, min_idx = row_idx.copy(), row_idx.copy()
        for selected_idx, order in (
            (tail_idx, np.lexsort((-offset, head_idx))),
            (min_idx, np.lexsort((min_step, head_idx))),
        ):
            heads, group_starts = np.unique(head_idx[order], return_index=True)
            selected_idx[heads] = order[group_starts]
        tail_idx = tail_idx[head_idx]
        min_idx = min_idx[head_idx]
        yield chunk.assign(
            length=(offset + length)[tail_idx],
            least=min_step[min_idx],
            least_at=(offset + min_offset)[min_idx],
            joined=step[tail_idx],
            joined_previous=previous[head_idx],
            place=offset,
        )


def replay_inserts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Simulate sequential inserts of rows sorted by conflict group and position, and yield the rejected positions.

    A group that starts in another partition is skipped, because its later rows depend on its earlier ones.
    """
    current_group, inserted_keys = None, set()
    for batch in batches:
        rejected_positions = []
        for group_start, position, row_keys in zip(
            batch["group_start"], batch["position"], batch["claims"]
        ):
            if position == group_start:
                current_group, inserted_keys = group_start, set()
            if group_start != current_group:
                continue
            if inserted_keys.isdisjoint(row_keys):
                inserted_keys.update(row_keys)
            else:
                rejected_positions.append(position)
        yield pd.DataFrame({"position": np.array(rejected_positions, dtype=np.int64)})
