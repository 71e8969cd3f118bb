"""Exact BM25 ranking with integer scores over a document-partitioned inverted index.

The index is a table with one posting list per term and *segment* (a bounded batch of documents), so no list grows with
the corpus, however frequent its term. A search joins the query terms to that table, scans each segment's posting lists
with `hybrid_scan`, and merges the per-segment top-k results.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    translate,
)

from civiclake.llm.arrays import (
    binary_array,
    binary_buffers,
    list_array,
    lengths_to_offsets,
    is_run_start,
)
from civiclake.llm.documents import text_bytes, slice_text_batches
from civiclake.llm.hybrid_scan import PostingCursor, find_top_documents
from civiclake.operators.latest import top_per_key
from civiclake.scratch import spill, spill_with_metrics

# A term is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lower-cased.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# BM25 parameters: k1 scaled by 10, and b scaled by 100.
SATURATION, LENGTH_SHARE = 12, 25

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Maps term bytes to their lower-case form and separator bytes to 0.
_TERM_TRANSLATION_TABLE = bytes(
    bytes([byte]).lower()[0] if re.match(TERM_PATTERN, chr(byte)) else 0
    for byte in range(256)
)
# Segment-local document numbers are stored in 16 bits.
_SEGMENT_DOCS = 1 << 16
# Besides its posting lists, each segment has a header row with a null term that holds its document ids and lengths.
_INDEX_SCHEMA = "segment bigint, term binary, n_docs int, docs binary, counts binary, ids array<bigint>, lengths array<bigint>"


@dataclass(frozen=True)
class LexicalIndex:
    rows: DataFrame
    # Number of documents with at least one term, and total number of term occurrences.
    n_docs: int
    n_terms: int


def build_lexical_index(
    documents: DataFrame, segment_bytes: int = 12 << 20
) -> LexicalIndex:
    """Index the full `text` of every document without a shuffle. Each task inverts `segment_bytes` of text at a time.

    Null texts, empty texts and texts with no terms are skipped. Every other row is indexed as a separate document, even
    if it is a duplicate or has a null id. A text longer than `segment_bytes` gets its own segment. Other columns are
    ignored.
    """
    texts = documents.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))
    index_df, metrics = spill_with_metrics(
        texts.mapInArrow(
            partial(_index_partition, segment_bytes=segment_bytes), _INDEX_SCHEMA
        ),
        n_docs="coalesce(sum(array_size(lengths)), 0)",
        n_terms="coalesce(sum(aggregate(lengths, 0L, (total, length) -> total + length)), 0)",
    )
    return LexicalIndex(index_df, **metrics)


def rank_documents(
    index: LexicalIndex,
    queries: DataFrame,
    k: int = 20,
    short_list: int = 256,
    block_terms: int = 20_000,
) -> DataFrame:
    """Return the top `k` documents per query (`query_id`, `text`) as `query_id`, 1-based `rank`, `doc_id` and `score`.

    A term that occurs in df of the N documents has an IDF weight of floor(1000 ln((2N + 2) / (2df + 1))). For each
    occurrence of the term in the query, a document with term frequency tf scores that weight times
    10^9 tf div (1000 tf + 12 m), where m = floor(75 + 25 * document length / mean document length).

    Queries are processed in blocks of about `block_terms` terms, so their number and length are unrestricted. Neither
    `block_terms` nor `short_list` affects the result. Only positive scores are returned, so a null query, a query with
    no terms or an empty index yields no rows. Ties are broken by ascending id, nulls first. Rows with the same
    `query_id`, including null, form one query made of their distinct texts. Other columns are ignored.
    """
    terms, n_query_terms = spill(_count_query_terms(queries))
    n_blocks = n_query_terms // block_terms + 1
    postings = index.rows.select("segment", "term", "n_docs", "docs", "counts")
    doc_frequencies = (
        postings.join(terms, "term", "left_semi")
        .groupBy("term")
        .agg(F.sum("n_docs").alias("df"))
    )
    weight_expr = (
        f"repeats * floor(1000 * ln({2 * index.n_docs + 2}D / (2 * df + 1))) AS weight"
    )
    query_weights, _ = spill(
        terms.join(doc_frequencies, "term")
        .groupBy("term", pmod(F.hash("query_id"), lit(n_blocks)).alias("block"))
        .agg(expr(f"collect_list(struct(query_id, {weight_expr})) AS askers"))
    )
    headers = index.rows.filter("term IS NULL").withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    search = partial(
        _search_partition,
        n_docs=index.n_docs,
        n_terms=index.n_terms,
        k=k,
        short_list=short_list,
    )
    hits = (
        headers.unionByName(
            postings.join(query_weights, "term"), allowMissingColumns=True
        )
        .drop("term")
        .repartition("block", "segment")
        .sortWithinPartitions("block", "segment", isnull("ids"))
        .mapInArrow(search, "query_id bigint, doc_id bigint, score bigint")
    )
    ranked = top_per_key(hits, ["query_id"], "score DESC, doc_id", k, "rank")
    return ranked.select("query_id", "rank", "doc_id", "score")


def _count_query_terms(queries: DataFrame) -> DataFrame:
    texts = queries.select(
        col("query_id").cast("bigint"), col("text").cast("string")
    ).distinct()
    terms = regexp_extract_all(
        translate("text", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        lit(TERM_PATTERN),
        0,
    ).cast("array<binary>")
    exploded = texts.select("query_id", explode(terms).alias("term"))
    return exploded.groupBy("query_id", "term").agg(count("*").alias("repeats"))


def _index_partition(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    for segment_id, documents in enumerate(
        _iter_segments(batches, segment_bytes), TaskContext.get().partitionId() << 32
    ):
        # Sort by id so that the scan can break ties by segment-local document number.
        sorted_docs = documents.take(
            pc.array_sort_indices(documents["doc_id"], null_placement="at_start")
        )
        yield from _build_inverted_segment(
            segment_id, sorted_docs["doc_id"], *_split_terms(sorted_docs["text"])
        )


def _iter_segments(
    batches: Iterable[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes, n_rows = [], 0, 0
    for texts in slice_text_batches(batches):
        for start in range(0, len(texts), _SEGMENT_DOCS):
            chunk = texts[start : start + _SEGMENT_DOCS]
            if buffer and (
                n_bytes + chunk.nbytes > segment_bytes
                or n_rows + len(chunk) > _SEGMENT_DOCS
            ):
                yield pa.concat_batches(buffer)
                buffer, n_bytes, n_rows = [], 0, 0
            buffer.append(chunk)
            n_bytes = n_bytes + chunk.nbytes
            n_rows = n_rows + len(chunk)
    if buffer:
        yield pa.concat_batches(buffer)


def _split_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize the texts, returning a flat dictionary-encoded array of terms and the term count of each text."""
    data, offsets = binary_buffers(pc.binary_join_element_wise(texts, b"", b" "))
    normalized = np.frombuffer(
        data.tobytes().translate(_TERM_TRANSLATION_TABLE), np.uint8
    )
    is_term_byte = normalized != 0
    starts, ends = np.flatnonzero(np.diff(is_term_byte, prepend=False)).reshape(-1, 2).T
    terms = binary_array(normalized[is_term_byte], lengths_to_offsets(ends - starts))
    return terms.dictionary_encode(), np.diff(starts.searchsorted(offsets))


def _build_inverted_segment(
    segment_id: int, doc_ids: pa.Array, terms: pa.DictionaryArray, lengths: np.ndarray
) -> Iterator[pa.RecordBatch]:
    doc_ids = doc_ids.filter(lengths > 0)
    lengths = lengths[lengths > 0]
    if not len(doc_ids):
        return
    term_doc_keys = terms.indices.to_numpy() * np.int64(_SEGMENT_DOCS) + np.repeat(
        np.arange(len(doc_ids)), lengths
    )
    term_doc_keys, counts = np.unique(term_doc_keys, return_counts=True)
    docs = term_doc_keys.astype(np.uint16)
    counts = counts.astype(np.min_scalar_type(counts.max()))
    offsets = term_doc_keys.searchsorted(
        np.arange(len(terms.dictionary) + 1) * _SEGMENT_DOCS
    )
    postings = {
        "term": terms.dictionary,
        "n_docs": pa.array(np.diff(offsets), pa.int32()),
        "docs": binary_array(docs.view(np.uint8), offsets * docs.itemsize),
        "counts": binary_array(counts.view(np.uint8), offsets * counts.itemsize),
    }
    header_offsets = np.array([0, len(doc_ids)])
    header = {
        "ids": list_array(doc_ids, header_offsets),
        "lengths": list_array(lengths, header_offsets),
    }
    for arrays, n_rows in ((header, 1), (postings, len(terms.dictionary))):
        columns = {
            name: arrays.get(name, pa.nulls(n_rows, column.type))
            for name, column in (postings | header).items()
        }
        yield pa.record_batch({"segment": np.full(n_rows, segment_id), **columns})


def _search_partition(
    batches: Iterator[pa.RecordBatch],
    n_docs: int,
    n_terms: int,
    k: int,
    short_list: int,
) -> Iterator[pa.RecordBatch]:
    """Search a partition's segments. Each query's top-k scores carry over, so later segments are mostly pruned."""
    for _, tiles in groupby(_rebatch_by_tile(batches), lambda tile: tile["block"][0]):
        top_scores = defaultdict(partial(np.zeros, k, np.int64))
        for tile in tiles:
            doc_ids, lengths = tile["ids"][0].values, tile["lengths"][0].as_py()
            length_norms = np.array(
                [
                    100 - LENGTH_SHARE + LENGTH_SHARE * length * n_docs // n_terms
                    for length in lengths
                ]
            )
            if cursors_by_query := _build_cursors(tile[1:], length_norms):
                hits = (
                    find_top_documents(
                        cursors, len(doc_ids), top_scores[query_id], short_list
                    )
                    for query_id, cursors in cursors_by_query.items()
                )
                docs, scores = zip(*hits)
                query_ids = pa.array(cursors_by_query, pa.int64()).take(
                    np.repeat(np.arange(len(cursors_by_query)), list(map(len, docs)))
                )
                columns = [
                    query_ids,
                    doc_ids.take(np.concatenate(docs)),
                    np.concatenate(scores),
                ]
                yield pa.record_batch(columns, ["query_id", "doc_id", "score"])


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input into one batch per tile, that is, per (block, segment) pair."""

    def split_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(
            is_run_start(batch["block"].to_numpy(), batch["segment"].to_numpy())
        )
        return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))

    runs = (run for batch in batches for run in split_runs(batch))
    for _, tile in groupby(runs, lambda run: (run["block"][0], run["segment"][0])):
        yield pa.concat_batches(list(tile))


def _build_cursors(
    postings: pa.RecordBatch, length_norms: np.ndarray
) -> dict[int | None, list[PostingCursor]]:
    """Build each query's posting cursors for one segment. Queries share the postings and differ only in weights."""
    cursors_by_query = defaultdict(list)
    if not len(postings):
        return cursors_by_query
    offsets = lengths_to_offsets(postings["n_docs"].to_numpy())
    docs = binary_buffers(postings["docs"])[0].view(np.uint16).astype(np.int64)
    counts = binary_buffers(postings["counts"])[0]
    counts = counts.view(f"u{len(counts) // len(docs)}").astype(np.int64)
    impacts = 10**9 * counts // (1000 * counts + SATURATION * length_norms[docs])
    max_impacts = np.maximum.reduceat(impacts, offsets[:-1]).tolist()
    for (start, end), max_impact, query_weights in zip(
        pairwise(offsets.tolist()), max_impacts, postings["askers"].to_pylist()
    ):
        for query_id, weight in map(dict.values, query_weights):
            cursors_by_query[query_id].append(
                PostingCursor(
                    docs[start:end], impacts[start:end], weight, weight * max_impact
                )
            )
    return cursors_by_query
