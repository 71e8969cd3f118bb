"""Word shingling, MinHash sketches and exact Jaccard similarity."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from civiclake.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_buffers,
    hash_spans,
    hash_windows,
    mix64,
    lengths_to_offsets,
    is_run_start,
)

SKETCH_TOKENS, TOKEN_TYPE = 128, np.dtype("<u2")
SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, sketch binary"

_PERMUTATIONS = (
    mix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
        np.uint32
    )
    | 1
)
_SHINGLES_PER_BATCH = 2048


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

    Words are split on ASCII whitespace, and only A-Z are lower-cased. A text with fewer than `width` words forms a
    single shingle, or none if it has no words.
    """
    data, offsets = binary_buffers(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    lowercased = data | ((ord("A") <= data) & (data <= ord("Z"))).view(np.uint8) << 5
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    word_hashes = hash_spans(lowercased, boundaries[::2], boundaries[1::2])
    shingles = hash_windows(word_hashes, width)
    word_offsets = np.searchsorted(boundaries[::2], offsets).tolist()
    for start, end in zip(word_offsets, word_offsets[1:]):
        if end - start < width:
            yield hash_windows(word_hashes[start:end], max(end - start, 1))
        else:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            yield sorted_shingles[is_run_start(sorted_shingles)]


def sketch_texts(texts: pa.Array, width: int) -> tuple:
    """Return the `SKETCH_SCHEMA` columns: each shingle set's size, exact-match fingerprint and MinHash sketch."""
    shingle_sets = list(iter_shingle_sets(texts, width))
    sizes = np.array(list(map(len, shingle_sets)))
    shingles = np.concatenate(shingle_sets).astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    min_hashes = np.stack(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in _PERMUTATIONS
        ],
        axis=1,
    )
    sketches = iter(mix64(min_hashes.astype(np.uint64)).astype(TOKEN_TYPE))
    return (
        sizes,
        [
            xxhash.xxh3_128_digest(shingle_set) if len(shingle_set) else None
            for shingle_set in shingle_sets
        ],
        [next(sketches).tobytes() if size else None for size in sizes],
    )


def jaccard_adjacency_matrix(
    texts: pa.Array, width: int, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix marking the text pairs whose exact Jaccard similarity is at least `threshold`.

    Shingles that occur in every text or in only one need no pairwise comparison. Intersections over the rest are
    counted by matrix multiplication.
    """
    shingle_sets = list(iter_shingle_sets(texts, width))
    sizes = np.array(list(map(len, shingle_sets)))
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    doc_indices = np.repeat(np.arange(len(shingle_sets), dtype=np.int32), sizes)[order]
    doc_freqs = np.diff(
        np.flatnonzero(is_run_start(shingles[order])), append=len(order)
    )
    is_informative = (doc_freqs > 1) & (doc_freqs < len(shingle_sets))
    intersections = np.full(
        (len(shingle_sets), len(shingle_sets)),
        np.count_nonzero(doc_freqs == len(shingle_sets)),
    )
    doc_indices = doc_indices[np.repeat(is_informative, doc_freqs)]
    doc_freqs = doc_freqs[is_informative]
    for start in range(0, len(doc_freqs), _SHINGLES_PER_BATCH):
        batch_freqs = doc_freqs[start : start + _SHINGLES_PER_BATCH]
        columns = np.repeat(np.arange(len(batch_freqs)), batch_freqs)
        incidence = np.zeros((len(shingle_sets), len(batch_freqs)), np.float32)
        incidence[doc_indices[: len(columns)], columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int16)
        doc_indices = doc_indices[len(columns) :]
    return (
        intersections * (threshold.denominator + threshold.numerator)
        >= np.add.outer(sizes, sizes) * threshold.numerator
    )
