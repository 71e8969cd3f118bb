"""Find documents that share a passage with another document, measuring its length in words rather than bytes.

As in `repeats`, a window's *anchor* is its minimizer (the word q-gram with the smallest hash), and consecutive windows
with the same anchor form a *segment*. Sorting the segments shows that most have a unique anchor, and that most of the
rest occur verbatim in another document, which confirms their document as a match. Individual windows are compared, by
64-bit hash, only for the anchors that remain unresolved.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, xxhash64

from civiclake.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_buffers,
    hash_spans,
    mix64,
    is_run_start,
)
from civiclake.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_on_doc_key,
    select_keyed_texts,
    text_bytes,
    slice_text_batches,
)
from civiclake.operators.joins import null_safe_join
from civiclake.scratch import spill

_SPANS_SCHEMA = f"{DOC_KEY_SCHEMA}, anchor bigint, content bigint"


def find_docs_with_shared_passages(
    documents: DataFrame, min_words: int = 51
) -> DataFrame:
    """Return the distinct `DOC_KEY` of each document that shares `min_words` consecutive words with another.

    Words are split on ASCII whitespace and compared exactly. Null and empty texts never match, and texts are never
    truncated. Rows with the same id (including null) and text are one document. Other columns are ignored, and empty
    input produces empty output.
    """
    segments_df, _ = spill(
        select_keyed_texts(documents).mapInArrow(
            partial(_hash_passages, width=min_words, whole=True), _SPANS_SCHEMA
        )
    )
    # Range partitioning on these columns spreads a skewed anchor across tasks.
    sorted_df = segments_df.orderBy("anchor", "content", *DOC_KEY)
    shared_segments_df, _ = spill(
        sorted_df.mapInArrow(
            _filter_repeated_anchors, f"{_SPANS_SCHEMA}, settled boolean"
        )
    )
    confirmed_docs_df, _ = spill(
        shared_segments_df.filter("settled").select(*DOC_KEY).distinct()
    )
    unconfirmed_df = shared_segments_df.filter("NOT settled")
    unresolved_anchors_df, _ = spill(
        null_safe_join(unconfirmed_df, confirmed_docs_df, DOC_KEY, "left_anti")
        .select("anchor")
        .distinct()
    )
    # Identical segments that are already confirmed need only one representative.
    representatives_df = (
        shared_segments_df.filter("settled")
        .join(unresolved_anchors_df, "anchor")
        .dropDuplicates(["anchor", "content"])
    )
    candidates_df = unconfirmed_df.join(unresolved_anchors_df, "anchor").union(
        representatives_df
    )
    anchors_by_doc_df, _ = spill(
        candidates_df.groupBy(*DOC_KEY).agg(collect_set("anchor").alias("wanted"))
    )
    texts_df = join_on_doc_key(
        documents.select("doc_id", "text"), anchors_by_doc_df, "inner"
    ).select(
        col("doc_id").cast("bigint"),
        xxhash64("text").alias("text_hash"),
        text_bytes().alias("text"),
        "wanted",
    )
    # Not materialised, so that a caller that also joins the texts on `DOC_KEY` can reuse the same shuffle.
    windows_df = texts_df.mapInArrow(
        partial(_hash_passages, width=min_words, whole=False), _SPANS_SCHEMA
    ).distinct()
    duplicate_hashes_df = windows_df.groupBy("content").count().filter("count > 1")
    return confirmed_docs_df.union(
        null_safe_join(
            windows_df, duplicate_hashes_df, ["content"], "left_semi"
        ).select(*DOC_KEY)
    ).distinct()


def _filter_repeated_anchors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the sorted segments whose anchor repeats, or may repeat across a batch boundary.

    Adds `settled`, which is true when another document in the batch contains an identical segment.
    """
    for batch in batches:
        anchors, content_hashes, *doc_keys = (
            batch[name].fill_null(0).to_numpy()
            for name in ("anchor", "content", *DOC_KEY)
        )
        anchor_group, content_group = (
            np.cumsum(is_run_start(*columns)) - 1
            for columns in ([anchors], [anchors, content_hashes])
        )
        is_confirmed = (
            np.bincount(content_group, is_run_start(content_group, *doc_keys))[
                content_group
            ]
            > 1
        )
        keep_mask = (
            (np.bincount(anchor_group)[anchor_group] > 1)
            | (anchor_group == 0)
            | (anchor_group == anchor_group[-1])
        )
        yield batch.append_column("settled", pa.array(is_confirmed)).filter(keep_mask)


def _hash_passages(
    batches: Iterator[pa.RecordBatch], width: int, whole: bool
) -> Iterator[pa.RecordBatch]:
    """Emit one row per segment if `whole` is set, otherwise one per window whose anchor is in the `wanted` column."""
    for batch in slice_text_batches(batches):
        data, offsets = binary_buffers(
            pc.binary_join_element_wise(batch["text"], b"", b" ")
        )
        word_bounds = np.flatnonzero(
            np.diff((data != 0x20) & ((data < 0x09) | (data > 0x0D)), prepend=False)
        )
        row_idx = np.repeat(
            np.arange(len(batch)), np.diff(word_bounds[::2].searchsorted(offsets))
        )
        if len(row_idx) < width:
            continue
        span_hasher = _make_span_hasher(
            mix64(hash_spans(data, word_bounds[::2], word_bounds[1::2]))
        )
        gram_size = (width + 2) // 3
        anchors = mix64(span_hasher(slice(-gram_size), slice(gram_size, None)))
        grams_covered = 1
        while step := min(grams_covered, width - gram_size + 1 - grams_covered):
            anchors = np.minimum(anchors[:-step], anchors[step:])
            grams_covered = grams_covered + step
        first_windows = last_windows = np.flatnonzero(
            row_idx[: len(anchors)] == row_idx[width - 1 :]
        )
        if whole:
            is_segment_start = is_run_start(
                anchors[first_windows], row_idx[first_windows]
            )
            first_windows, last_windows = (
                first_windows[is_segment_start],
                first_windows[np.roll(is_segment_start, -1)],
            )
        else:
            first_windows = last_windows = first_windows[
                np.isin(
                    anchors[first_windows].view(np.int64), batch["wanted"].flatten()
                )
            ]
        hashes = {
            "anchor": anchors[first_windows].view(np.int64),
            "content": span_hasher(first_windows, last_windows + width).view(np.int64),
        }
        yield pa.record_batch(
            {name: batch[name].take(row_idx[first_windows]) for name in DOC_KEY}
            | hashes
        )


def _make_span_hasher(word_hashes: np.ndarray) -> Callable[..., np.ndarray]:
    """Return a function that computes the polynomial hashes of spans of `word_hashes` from their starts and ends."""
    powers, inverse_powers = (
        np.cumprod(
            np.full(
                len(word_hashes) + 1, pow(GOLDEN_RATIO_64, exponent, 1 << 64), np.uint64
            )
        )
        for exponent in (1, -1)
    )
    prefix_sums = np.cumsum(np.append(np.uint64(0), word_hashes) * powers)
    return (
        lambda starts, ends: (prefix_sums[ends] - prefix_sums[starts])
        * inverse_powers[starts]
    )
