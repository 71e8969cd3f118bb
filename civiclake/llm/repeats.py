"""Remove long duplicate substrings using a suffix array built by bucket-pointer refinement.

A suffix array is many times the size of its corpus, so the suffixes are first partitioned into buckets that Spark can
process independently. A suffix's *window* is its first `min_bytes` bytes, and its *anchor* is the window's minimizer:
the q-gram with the smallest hash. Equal windows have equal anchors, and adjacent suffixes usually share an anchor, so
they are shuffled together as one *segment*.

1. List the segments without their bytes. An anchor that occurs once has no duplicates, which prunes most of a corpus.
2. Shuffle the remaining segments to their anchor's bucket, and sort its suffixes to a depth of `min_bytes`.
3. Remove the windows of the suffixes that still share a bucket.

A skewed anchor is salted into slices. Each is refined separately, and their final buckets are merged by 128-bit digest.
The refinement follows Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    isnull,
    sort_array,
    struct,
    when,
    xxhash64,
)

from civiclake.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    sliding_uint64_view,
    binary_buffers,
    list_array,
    mask_low_bytes,
    mix64,
    lengths_to_offsets,
    is_run_start,
)
from civiclake.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    SLICE_BYTES,
    join_on_doc_key,
    select_keyed_texts,
    text_bytes,
    slice_text_batches,
    rebatch_by_group,
    with_kernel_columns,
)
from civiclake.operators.joins import null_safe_join
from civiclake.scratch import spill

# Number of windows per batch when computing anchors.
_WINDOWS_PER_BATCH = 1 << 15

_SEGMENTS_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, anchor bigint, start int, size int, sightings int"
)
_SPANS_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, end int, repeated boolean, digest binary"
_RESULT_SCHEMA = "n_bytes bigint, n_removed bigint, removed_spans array<struct<start: int, end: int>>, kept_bytes binary"


def remove_repeated_spans(
    documents: DataFrame, min_bytes: int = 400, bucket_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once in the corpus.

    Adds `n_bytes`, `n_removed`, `removed_spans` (maximal ranges of UTF-8 offsets, end exclusive) and `kept_bytes`,
    which is binary because a span boundary may fall inside a character. All occurrences are removed, including
    overlapping ones, and matches never cross documents. `bucket_bytes` is how much text a task sorts at once, using
    about 50 times as much memory; it does not affect the result.

    Null texts are treated as empty. Duplicate rows count as repeats, so the text is removed from both. Texts are never
    truncated. No occurrence is retained, so no tie-breaking is needed. Null ids are preserved, existing columns with
    the output names are overwritten, and empty input gives empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    segments_df, _ = spill(
        select_keyed_texts(documents).mapInArrow(
            partial(_list_segments, width=min_bytes), _SEGMENTS_SCHEMA
        )
    )
    spans_df = (
        _join_text_bytes(_bucket_repeated_anchors(segments_df, bucket_bytes), documents)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_find_repeats_by_bucket, width=min_bytes), _SPANS_SCHEMA)
    )
    # Each slice emits a digest at most once. Spans with a null digest are already resolved and are salted to avoid skew.
    digest_window = Window.partitionBy(
        "digest", when(isnull("digest"), xxhash64(*DOC_KEY, "start"))
    )
    removed_df = (
        spans_df.withColumn(
            "repeated", col("repeated") | (count("*").over(digest_window) > 1)
        )
        .filter("repeated")
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_set(struct("start", "end"))).alias("removed_spans"))
    )
    spans_col = coalesce("removed_spans", array())
    return with_kernel_columns(
        join_on_doc_key(documents, removed_df),
        _RESULT_SCHEMA,
        lambda: _remove_spans,
        text_bytes(),
        spans_col,
    )


def _bucket_repeated_anchors(segments_df: DataFrame, bucket_bytes: int) -> DataFrame:
    """Keep segments whose anchor occurs more than once and assign a `bucket`, salting skewed (`crowded`) anchors."""
    repeated_anchors_df = (
        segments_df.groupBy("anchor")
        .agg(
            F.sum("sightings").alias("total"),
            ceil(F.sum("size") / bucket_bytes).alias("slices"),
        )
        .filter("total > 1")
    )
    return null_safe_join(segments_df, repeated_anchors_df, ["anchor"]).selectExpr(
        *DOC_KEY,
        "start",
        "size",
        "xxhash64(anchor, pmod(xxhash64(doc_id, text_hash, start), slices)) AS bucket",
        "slices > 1 AS crowded",
    )


def _join_text_bytes(segments_df: DataFrame, documents: DataFrame) -> DataFrame:
    doc_segments_df = segments_df.groupBy(*DOC_KEY).agg(
        collect_set(struct("bucket", "crowded", "start", "size")).alias("wanted")
    )
    return (
        join_on_doc_key(documents.select("doc_id", "text"), doc_segments_df, "inner")
        .select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            text_bytes().alias("text"),
            "wanted",
        )
        .select(*DOC_KEY, "text", inline("wanted"))
        .selectExpr(
            *DOC_KEY,
            "bucket",
            "crowded",
            "start",
            "substring(text, start + 1, size) AS text",
        )
    )


def _list_segments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per run of windows with the same anchor. A run with `sightings` > 1 may contain its own repeats."""
    for batch in slice_text_batches(batches):
        data, offsets = binary_buffers(batch["text"])
        window_ends = np.maximum(offsets[1:] - width + 1, offsets[:-1])
        boundaries = np.union1d(offsets, window_ends)
        for chunk_start in range(0, len(data) - width + 1, _WINDOWS_PER_BATCH):
            hashes, minimizers = _compute_minimizers(
                data[chunk_start : chunk_start + _WINDOWS_PER_BATCH + width - 1], width
            )
            chunk_end = chunk_start + len(minimizers)
            starts = np.union1d(
                chunk_start + np.flatnonzero(is_run_start(minimizers)),
                boundaries[(chunk_start <= boundaries) & (boundaries < chunk_end)],
            )
            anchors, rows = (
                hashes[minimizers[starts - chunk_start]],
                np.searchsorted(offsets, starts, "right") - 1,
            )
            in_bounds = starts < window_ends[rows]
            run_starts = np.flatnonzero(is_run_start(anchors, rows, in_bounds))
            anchor_counts = np.diff(run_starts, append=len(starts))
            window_counts = np.diff(starts[run_starts], append=chunk_end)
            columns = {
                **{name: batch[name].take(rows[run_starts]) for name in DOC_KEY},
                "anchor": anchors[run_starts].view(np.int64),
                "start": (starts[run_starts] - offsets[rows[run_starts]]).astype(
                    np.int32
                ),
                "size": (window_counts + width - 1).astype(np.int32),
                "sightings": anchor_counts.astype(np.int32),
            }
            yield pa.record_batch(columns).filter(in_bounds[run_starts])


def _compute_minimizers(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every q-gram and the position of the leftmost minimum hash in each window.

    q is about a third of the window: long enough for q-grams to be rare, and short enough to give long segments.
    """
    gram_size = min(8, (width + 2) // 3)
    hashes = mix64(
        mask_low_bytes(
            sliding_uint64_view(data)[: len(data) - gram_size + 1], gram_size
        )
    )
    while 6 * gram_size <= width:
        hashes = (
            hashes[:-gram_size] * (GOLDEN_RATIO_64 + 2 * gram_size) + hashes[gram_size:]
        )
        gram_size *= 2
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, width - gram_size + 1 - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return hashes, (minima & position_mask).view(np.int64)


def refine_buckets(
    data: np.ndarray, suffix_lengths: np.ndarray, width: int
) -> np.ndarray:
    """Bucket the suffixes by their first `width` bytes, and return a pointer from each to its bucket's representative.

    The pointer of a suffix shorter than `width` is undefined. The initial buckets group equal q-grams. Each round then
    sorts every bucket by the pointers at later offsets, packing as many as fit into one sort key. Those pointers were
    refined in the previous round, so the sort depth grows geometrically. Singleton buckets need no further refinement.
    """
    pointers = np.arange(len(data), dtype=np.int32)
    pointer_bits = max(len(data).bit_length(), 16)
    depth = min(8, width)
    suffixes = pointers[suffix_lengths >= depth]
    keys = mask_low_bytes(sliding_uint64_view(data)[suffixes], depth)
    order = np.argsort(keys)
    while True:
        suffixes = suffixes[order]
        is_bucket_start = is_run_start(keys[order])
        buckets = np.cumsum(is_bucket_start, dtype=np.int32) - 1
        pointers[suffixes] = suffixes[is_bucket_start][buckets]
        if depth == width:
            return pointers
        next_depth = min(depth * (63 // pointer_bits), width)
        unresolved = ~(is_bucket_start & np.roll(is_bucket_start, -1)) & (
            suffix_lengths[suffixes] >= next_depth
        )
        suffixes = suffixes[unresolved]
        keys = buckets[unresolved].astype(np.int64)
        for offset in range(depth, next_depth, depth):
            keys <<= pointer_bits
            keys |= pointers[min(offset, next_depth - depth) :][suffixes]
        order = np.argsort(keys, kind="stable")
        depth = next_depth


def _find_repeats_by_bucket(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for segments in rebatch_by_group(batches, "bucket", "text", SLICE_BYTES):
        yield from _find_repeated_spans(segments, width)


def _find_repeated_spans(
    segments: pa.RecordBatch, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in a batch of complete buckets, plus a digest per final bucket of skewed anchors."""
    encoded = segments["text"].dictionary_encode()
    data, offsets = binary_buffers(encoded.dictionary)
    row_to_text = encoded.indices.to_numpy()
    sizes = np.diff(offsets)
    _, text_to_row, text_counts = np.unique(
        row_to_text, return_index=True, return_counts=True
    )

    def build_spans(
        rows: np.ndarray, relative_starts, size, repeated=True, digests=None
    ) -> pa.RecordBatch:
        start = segments["start"].to_numpy()[rows] + relative_starts
        columns = {
            **{name: segments[name].take(rows) for name in DOC_KEY},
            "start": start.astype(np.int32),
            "end": (start + size).astype(np.int32),
            "repeated": np.full(len(rows), repeated),
            "digest": pa.array(digests or [None] * len(rows), pa.binary()),
        }
        return pa.record_batch(columns)

    # Identical segments are deduplicated before sorting, and all of their windows count as repeats.
    duplicate_rows = np.flatnonzero(text_counts[row_to_text] > 1)
    yield build_spans(duplicate_rows, 0, sizes[row_to_text[duplicate_rows]])

    byte_to_text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    suffix_lengths = offsets[1:].astype(np.int32)[byte_to_text] - np.arange(
        len(data), dtype=np.int32
    )
    window_starts = np.flatnonzero(suffix_lengths >= width)
    pointers = refine_buckets(data, suffix_lengths, width)[window_starts]
    text_ids = byte_to_text[window_starts]
    is_repeated = np.bincount(pointers)[pointers] > 1
    is_duplicate = text_counts[text_ids] > 1
    rows = text_to_row[text_ids]
    relative_starts = window_starts - offsets[text_ids]

    run_starts = np.flatnonzero(is_run_start(text_ids, is_repeated))
    run_lengths = np.diff(run_starts, append=len(window_starts))
    emit_mask = (is_repeated & ~is_duplicate)[run_starts]
    yield build_spans(
        rows[run_starts[emit_mask]],
        relative_starts[run_starts[emit_mask]],
        run_lengths[emit_mask] + width - 1,
    )

    representatives = np.flatnonzero(
        (pointers == window_starts)
        & segments["crowded"].to_numpy(zero_copy_only=False)[rows]
    )
    for chunk_start in range(0, len(representatives), _WINDOWS_PER_BATCH):
        chunk = representatives[chunk_start : chunk_start + _WINDOWS_PER_BATCH]
        digests = [
            xxhash.xxh3_128_digest(data[start : start + width])
            for start in window_starts[chunk].tolist()
        ]
        yield build_spans(
            rows[chunk],
            relative_starts[chunk],
            width,
            is_repeated[chunk] | is_duplicate[chunk],
            digests,
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> tuple:
    """Merge each text's sorted spans into maximal ranges and remove them from the text."""
    data, offsets = binary_buffers(texts)
    rows = np.repeat(np.arange(len(texts)), spans.value_lengths().to_numpy())
    starts, ends = (
        offsets[rows] + column.to_numpy() for column in spans.flatten().flatten()
    )
    max_ends = np.maximum.accumulate(ends)
    is_range_start = is_run_start(rows)
    is_range_start[1:] |= starts[1:] > max_ends[:-1]
    rows, starts, ends = (
        rows[is_range_start],
        starts[is_range_start],
        max_ends[np.roll(is_range_start, -1)],
    )

    run_lengths = np.diff(
        np.column_stack((starts, ends)).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
    merged_spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    return (
        np.diff(offsets),
        np.diff(cumulative_removed),
        list_array(merged_spans, span_offsets),
        binary_array(kept_bytes, offsets - cumulative_removed),
    )
