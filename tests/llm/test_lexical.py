"""Tests that lexical ranking matches brute-force BM25 scoring of every document. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from civiclake.llm.hybrid_scan import PostingCursor, find_top_documents
from civiclake.llm.lexical import build_lexical_index, rank_documents
from tests.support import create_df, collect_tuples

DOCUMENTS = "doc_id bigint, text string"
QUERIES = "query_id bigint, text string"


def tokenize_terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def ranking(documents: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    doc_term_freqs = [
        (doc_id, Counter(tokenize_terms(text)))
        for doc_id, text in documents
        if tokenize_terms(text)
    ]
    n_docs = len(doc_term_freqs)
    n_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)

    def bm25_score(term_freqs: Counter, query_terms: list[bytes]) -> int:
        length_norm = 75 + 25 * term_freqs.total() * n_docs // n_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            idf[term]
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + 12 * length_norm))
            for term in query_terms
        )

    rows = []
    for query_id, text in queries:
        top_k = sorted(
            (-bm25_score(term_freqs, tokenize_terms(text)), doc_id)
            for doc_id, term_freqs in doc_term_freqs
        )[:k]
        rows += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return rows


def zipf_text(rng: random.Random, n_words: int) -> str:
    return " ".join(f"w{int(rng.paretovariate(0.35))}" for _ in range(n_words))


@pytest.mark.parametrize(
    "segment_bytes, settings",
    [
        (12 << 20, {}),
        (12 << 20, {"short_list": 0}),
        (1, {"short_list": 8, "block_terms": 40}),
    ],
)
def test_ranking_matches_brute_force_across_segment_and_scan_settings(
    spark, spread, configure, segment_bytes, settings
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(1)
    texts = [zipf_text(rng, rng.randint(1, 60)) for _ in range(1000)]
    documents = list(zip(rng.sample(range(-700, 800), 1500), texts + texts[:1] * 500))
    queries = list(
        enumerate(
            [texts[0], "w1", *(zipf_text(rng, rng.randint(1, 25)) for _ in range(25))]
        )
    )
    index = build_lexical_index(
        create_df(spark, DOCUMENTS, documents).repartition(2), segment_bytes
    )
    ranked_df = rank_documents(index, create_df(spark, QUERIES, queries), 7, **settings)
    assert collect_tuples(ranked_df) == ranking(documents, queries, 7)


def test_case_folding_is_ascii_only_and_long_texts_are_not_truncated(spark):
    texts = [
        "Café CAFÉ café",
        "cafÉ_2x—y\0z",
        "2X—Y",
        "日本語 𝔘",
        "filler " * 70_000 + "needle",
    ]
    documents = list(enumerate([*texts, "ab", "cd", "!?", "", None]))
    queries = list(
        enumerate(
            ["café", "CAFÉ cafÉ", "2x—y", "𝔘", "needle filler", "abcd", "...", "", None]
        )
    )
    index = build_lexical_index(create_df(spark, DOCUMENTS, documents).coalesce(1))
    assert (index.n_docs, index.n_terms) == (7, 70_012)
    assert collect_tuples(
        rank_documents(index, create_df(spark, QUERIES, queries))
    ) == ranking(documents, queries, 20)


def test_handles_more_documents_than_segment_capacity(spark):
    docs_df = spark.range(70_000, numPartitions=1).selectExpr(
        "id AS doc_id", "concat('n', id % 69000) AS text"
    )
    ranked_df = rank_documents(
        build_lexical_index(docs_df),
        create_df(spark, QUERIES, [(1, "n5"), (2, "n68000")]),
    )
    assert collect_tuples(ranked_df, "query_id", "doc_id") == [
        (1, 5),
        (1, 69_005),
        (2, 68_000),
    ]


def test_handles_null_ids_duplicates_column_name_collisions_and_empty_tables(spark):
    colliding_columns = [
        f"'mine' AS {name}"
        for name in ("term", "segment", "block", "score", "rank", "df")
    ]
    docs_df = create_df(
        spark, DOCUMENTS, [(2, "a"), (None, "a"), (2, "a"), (3, "b")]
    ).selectExpr("*", *colliding_columns)
    queries_df = create_df(
        spark, QUERIES, [(None, "a"), (None, "a"), (None, "b")]
    ).selectExpr("*", *colliding_columns)
    index, (rare_score, common_score) = build_lexical_index(docs_df), (
        idf * (10**9 // 2200) for idf in (1203, 356)
    )
    expected = [
        (None, 1, 3, rare_score),
        (None, 2, None, common_score),
        (None, 3, 2, common_score),
        (None, 4, 2, common_score),
    ]
    assert collect_tuples(rank_documents(index, queries_df)) == expected
    assert collect_tuples(rank_documents(index, queries_df.limit(0))) == []
    assert (
        collect_tuples(
            rank_documents(build_lexical_index(docs_df.limit(0)), queries_df)
        )
        == []
    )


def test_skips_most_of_a_long_posting_list(monkeypatch):
    rng = np.random.default_rng(2)
    probe_counts = Counter()
    common_cursor = PostingCursor(
        np.arange(50_000), rng.integers(1, 100, 50_000), 1, 99
    )
    rare_cursors = [
        PostingCursor(
            np.sort(rng.choice(50_000, 200, replace=False)), np.full(200, 50), 20, 1000
        )
        for _ in range(5)
    ]
    original_skip_to = PostingCursor.skip_to
    monkeypatch.setattr(
        PostingCursor,
        "skip_to",
        lambda self, docs: probe_counts.update({self.bound: len(docs)})
        or original_skip_to(self, docs),
    )
    docs, scores = find_top_documents(
        [common_cursor, *rare_cursors], 50_000, np.zeros(10, np.int64), short_list=256
    )

    expected_scores = common_cursor.impacts + 1000 * np.bincount(
        np.concatenate([cursor.docs for cursor in rare_cursors]), minlength=50_000
    )
    assert list(docs) == list(
        np.argsort(-expected_scores, kind="stable")[:10]
    ) and list(scores) == list(expected_scores[docs])
    assert len(probe_counts) == 2 and probe_counts[99] < 2500
