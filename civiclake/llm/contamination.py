"""Detect benchmark items in a corpus, even if their numbers, names and units were changed.

Both sides are canonicalised to templates, and their token windows are joined by hash. A fixed-size Bloom filter drops
almost all corpus windows during the scan, so only likely matches are shuffled. Matching is seed-and-extend: a shared
window gives the item's offset in the document, and the two are then compared over the item's full length.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    size,
    struct,
    when,
)

from civiclake.llm.arrays import decoded
from civiclake.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_on_doc_key,
    select_keyed_texts,
    text_bytes,
    slice_text_batches,
    temp_column_name,
    with_kernel_columns,
)
from civiclake.llm.templates import NAME_SLOT, UNIT_SLOT, Canonicaliser, Reading
from civiclake.operators.joins import null_safe_join
from civiclake.scratch import spill

# Number of 64-bit Bloom filter cells (8 MB in total). Each shift selects the part of a hash that picks one bit to set.
_BLOOM_CELLS = 1 << 20
_BLOOM_SHIFTS = (40, 46, 52)

_WINDOWS_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, templated boolean, width int, hash bigint, token int"
)
_LEAKS_SCHEMA = "leaks array<struct<item_id: bigint, n_words: int, coverage: double, reparameterised: boolean>>"
_ITEM_KEY = ("item_id", "item_hash")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_words: int = 13,
    min_consistency: float = 0.75,
    min_phrase_words: int = 5,
) -> DataFrame:
    """Add `leaks`, the `benchmark` items (`item_id`, `text`) found in each document, and a `contaminated` flag.

    Runs of at least `window` tokens are matched verbatim or as templates, and runs at the same offset form an
    alignment. An alignment is valid if at least `min_consistency` of its slot mappings of each type are consistent:
    each name or unit in the item maps to a single one in the document, and distinct names stay distinct. Numbers and
    pronouns are unconstrained, since they coincide by chance. An item has leaked if valid alignments cover `min_words`
    of its words, or all of them. Each leak has `item_id`, `n_words` covered, `coverage`, and `reparameterised`, which
    is true if any slot value differs.

    An item shorter than a window must match in full. An item with fewer than `min_phrase_words` words could occur in
    any sentence, so it must match verbatim and span whole lines. Only items with no words cannot be checked;
    `find_uncheckable_items` returns them. A template alignment is rejected if, taken as a whole, it is just a list: it
    has no literal word, or both its literal words and its distinct tokens number less than half a window.

    Null and empty texts match nothing. Duplicate items are reported once, duplicate documents are each reported, and
    null ids are preserved. Texts are never truncated. Thresholds are inclusive. Input columns with the same names as
    the added ones are replaced, and empty input yields empty output.
    """
    items = select_keyed_texts(
        benchmark.select(col("item_id").alias("doc_id"), "text").distinct()
    )
    candidates, _ = spill(
        _find_candidates(documents, items, range(min_phrase_words, window + 1))
    )
    # `leaks` holds the candidates until they are verified. Only texts with candidates are processed again.
    with_candidates = join_on_doc_key(
        documents, candidates.withColumnRenamed("candidates", "leaks")
    )
    text = when(col("leaks").isNotNull(), text_bytes()).otherwise(lit(b""))
    verify = partial(
        _verify_candidates,
        window=window,
        min_words=min_words,
        min_consistency=min_consistency,
    )
    verified = with_kernel_columns(
        with_candidates,
        _LEAKS_SCHEMA,
        lambda: partial(verify, Canonicaliser()),
        text,
        col("leaks"),
    )
    return verified.withColumn("contaminated", size("leaks") > 0)


def find_uncheckable_items(benchmark: DataFrame) -> DataFrame:
    """Return the rows whose `text` is null or has no word or number, and so cannot match any document."""

    def has_words(texts: pa.Array) -> list[np.ndarray]:
        return [
            np.bincount(
                Canonicaliser().readings(decoded(texts))[0].row, minlength=len(texts)
            )
            > 0
        ]

    flag_col = temp_column_name()
    return (
        with_kernel_columns(
            benchmark, f"{flag_col} boolean", lambda: has_words, text_bytes()
        )
        .filter(~col(flag_col))
        .drop(flag_col)
    )


def _find_candidates(
    documents: DataFrame, items: DataFrame, widths: range
) -> DataFrame:
    """Return, for each `DOC_KEY`, the items that share a seed with the document and the offsets of those matches.

    Seeds with a width in `widths` can match anywhere; narrower seeds must match verbatim and span whole lines.
    """
    item_windows, _ = spill(
        items.mapInArrow(partial(_hash_item_windows, widths=widths), _WINDOWS_SCHEMA)
    )
    window_shapes = (
        item_windows.select("templated", "width", col("width") < widths.start)
        .distinct()
        .collect()
    )
    hash_windows = partial(
        _hash_corpus_windows,
        shapes=list(map(tuple, window_shapes)),
        filled_cells=_build_bloom_cells(item_windows),
    )
    corpus_windows = select_keyed_texts(documents).mapInArrow(
        hash_windows, _WINDOWS_SCHEMA
    )
    item_renames = {
        "doc_id": "item_id",
        "text_hash": "item_hash",
        "token": "item_token",
    }
    seeds = corpus_windows.join(
        item_windows.withColumnsRenamed(item_renames), ["hash", "templated", "width"]
    )
    alignment = struct("templated", (col("token") - col("item_token")).alias("shift"))
    pairs = seeds.groupBy(*DOC_KEY, *_ITEM_KEY).agg(
        collect_set(alignment).alias("placements")
    )
    with_item_text = null_safe_join(
        pairs, items.withColumnsRenamed(item_renames), _ITEM_KEY
    )
    return with_item_text.groupBy(*DOC_KEY).agg(
        collect_list(struct("item_id", "text", "placements")).alias("candidates")
    )


def _verify_candidates(
    canonicaliser: Canonicaliser,
    texts: pa.Array,
    candidates: pa.Array,
    window: int,
    min_words: int,
    min_consistency: float,
) -> list[list[list[tuple]]]:
    """Verify each text's candidates and return its leaks, sorted by item id."""
    leaks = [[] for _ in range(len(texts))]
    candidate_rows = np.flatnonzero(candidates.is_valid())
    pairs = pa.RecordBatch.from_struct_array(candidates.flatten())
    if not len(pairs):
        return [leaks]
    doc_readings = canonicaliser.readings(decoded(texts.take(candidate_rows)))
    doc_indices = np.repeat(
        np.arange(len(candidate_rows)), candidates.value_lengths().drop_null()
    )
    for batch in slice_text_batches(
        [pairs.append_column("suspect", pa.array(doc_indices))]
    ):
        item_readings = canonicaliser.readings(decoded(batch["text"]))
        for i, pair in enumerate(batch.drop_columns("text").to_pylist()):
            item = [reading.of_row(i) for reading in item_readings]
            document = [reading.of_row(pair["suspect"]) for reading in doc_readings]
            word_mask = np.zeros(len(item[0].row), bool)
            reparameterised = False
            for alignment in pair["placements"]:
                item_tokens = item[alignment["templated"]]
                doc_tokens = document[alignment["templated"]]
                token_mask, slots_differ = _align(
                    item_tokens, doc_tokens, alignment["shift"], window, min_consistency
                )
                word_mask |= np.repeat(
                    token_mask, item_tokens.last_word - item_tokens.first_word + 1
                )
                reparameterised |= slots_differ
            if (n_covered := int(word_mask.sum())) >= min(len(word_mask), min_words):
                leak = (
                    pair["item_id"],
                    n_covered,
                    n_covered / len(word_mask),
                    reparameterised,
                )
                leaks[candidate_rows[pair["suspect"]]].append(leak)
    return [
        [
            sorted(doc_leaks, key=lambda leak: (leak[0] is not None, leak))
            for doc_leaks in leaks
        ]
    ]


def _align(
    item: Reading, document: Reading, offset: int, window: int, min_consistency: float
) -> tuple[np.ndarray, bool]:
    """Align an item at token `offset` of a document. Return its matched-token mask and whether any slot differs."""
    length = len(item.symbol)
    width = min(window, length)
    start = max(-offset, 0)
    end = min(length, len(document.symbol) - offset)
    equal = np.zeros(length, bool)
    equal[start:end] = (
        item.symbol[start:end] == document.symbol[start + offset : end + offset]
    )
    # Any word after a number is parsed as a unit, so a unit at the end of a run only matches if its value is the same.
    trailing_units = np.flatnonzero(
        equal[:-1] & ~equal[1:] & (item.symbol[:-1] == UNIT_SLOT)
    )
    equal[trailing_units] = (
        item.value[trailing_units] == document.value[trailing_units + offset]
    )
    run_ids = np.cumsum(~equal)
    matched = equal & (np.bincount(run_ids, equal)[run_ids] >= width)

    slots = np.flatnonzero(matched & (item.value != 0))
    mappings = set(
        zip(
            item.symbol[slots].tolist(),
            item.value[slots].tolist(),
            document.value[slots + offset].tolist(),
        )
    )
    symbols = item.symbol[matched].tolist()
    is_list = 2 * max(len(symbols) - len(slots), len(set(symbols))) < width
    if is_list or _slot_consistency(mappings) < min_consistency:
        return np.zeros(length, bool), False
    return matched, any(
        item_value != doc_value for _, item_value, doc_value in mappings
    )


def _slot_consistency(mappings: set[tuple[int, int, int]]) -> float:
    """Return the lowest fraction of non-conflicting (type, item value, document value) mappings of any slot type."""

    def distinct_ratio(slot_type: int, value_index: int) -> float:
        values = [
            mapping[value_index] for mapping in mappings if mapping[0] == slot_type
        ]
        return len(set(values)) / len(values) if values else 1

    return min(
        distinct_ratio(NAME_SLOT, 1),
        distinct_ratio(NAME_SLOT, 2),
        distinct_ratio(UNIT_SLOT, 1),
    )


def _build_bloom_cells(windows: DataFrame) -> list[np.ndarray]:
    """Build a blocked Bloom filter over the window hashes and return its non-empty cells' indices and bitmasks."""
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _BLOOM_SHIFTS
    )
    cells = windows.groupBy(expr(f"hash & {_BLOOM_CELLS - 1}")).agg(
        bit_or(expr(bitmask_expr))
    )
    return [column.to_numpy() for column in cells.toArrow().columns]


def _hash_item_windows(
    batches: Iterator[pa.RecordBatch], widths: range
) -> Iterator[pa.RecordBatch]:
    canonicaliser = Canonicaliser()
    for batch in slice_text_batches(batches):
        for templated, reading in enumerate(
            canonicaliser.readings(decoded(batch["text"]))
        ):
            item_widths = np.minimum(np.bincount(reading.row), widths.stop - 1)
            for width in widths if templated else range(1, widths.stop):
                starts, hashes = reading.windows(width)
                mask = item_widths[reading.row[starts]] == width
                yield _build_seed_batch(
                    batch, reading, bool(templated), starts[mask], hashes[mask], width
                )


def _hash_corpus_windows(
    batches: Iterator[pa.RecordBatch],
    shapes: list[tuple[bool, int, bool]],
    filled_cells: list[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    canonicaliser = Canonicaliser()
    bloom_filter = np.zeros(_BLOOM_CELLS, np.uint64)
    bloom_filter.put(filled_cells[0], filled_cells[1].view(np.uint64))
    for batch in slice_text_batches(batches):
        readings = canonicaliser.readings(decoded(batch["text"]))
        for templated, width, whole_lines in shapes:
            starts, hashes = readings[templated].windows(width, whole_lines)
            for shift in _BLOOM_SHIFTS:
                bits = bloom_filter.take(hashes.view(np.int64) & (_BLOOM_CELLS - 1))
                hits = np.flatnonzero(bits >> (hashes >> shift & 63) & 1)
                starts, hashes = starts[hits], hashes[hits]
            if len(starts):
                yield _build_seed_batch(
                    batch, readings[templated], templated, starts, hashes, width
                )


def _build_seed_batch(
    batch: pa.RecordBatch,
    reading: Reading,
    templated: bool,
    starts: np.ndarray,
    hashes: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    """Return `_WINDOWS_SCHEMA` rows for the seeds, the windows with a literal word. Every valid alignment has one."""
    rows = reading.row[starts]
    slot_values = reading.value[starts[:, None] + np.arange(width)]
    columns = {
        **{name: batch[name].take(rows) for name in DOC_KEY},
        "templated": np.full(len(rows), templated),
        "width": np.full(len(rows), width, np.int32),
        "hash": hashes.view(np.int64),
        "token": (starts - np.searchsorted(reading.row, rows)).astype(np.int32),
    }
    return pa.record_batch(columns).filter((slot_values == 0).any(axis=1))
