"""Shared-passage detection matches a brute-force comparison of every sliding window."""

import random
from collections import defaultdict

import pytest

from civiclake.llm.passages import find_docs_with_shared_passages
from tests.llm.support import generate_text
from tests.support import create_df, collect_tuples


@pytest.mark.parametrize("width", [3, 51])
def test_shared_passages_match_brute_force_with_edge_case_rows(spark, width):
    rng = random.Random(width)
    long_text = generate_text("long", 60_000)
    texts = [
        None,
        "",
        "one",
        long_text,
        long_text[-20 * width :],
        f"{generate_text('own', 80)} " * 3,
        *[generate_text("hot", 70)] * 40,
    ]
    for seed in range(60):
        passage = generate_text(seed, width + rng.randint(-2, 2)).split()
        for separator in (" ", "\t\n"):
            surrounding_texts = (
                generate_text((seed, separator, side), rng.randrange(2 * width))
                for side in "ab"
            )
            texts.append(f" {separator.join(passage)} ".join(surrounding_texts))
    rows = [
        *enumerate(texts),
        *[(-1, generate_text("twice", 60))] * 2,
        (None, generate_text("hot", 60)),
    ]

    doc_ids_by_window = defaultdict(set)
    for doc_id, text in rows:
        words = (text or "").split()
        for start in range(len(words) - width + 1):
            doc_ids_by_window[hash(tuple(words[start : start + width]))].add(doc_id)
    expected = {
        (doc_id,)
        for doc_ids in doc_ids_by_window.values()
        if len(doc_ids) > 1
        for doc_id in doc_ids
    }
    docs = (
        create_df(spark, "doc_id bigint, text string", rows)
        .selectExpr("*", "1 AS anchor", "1 AS wanted")
        .repartition(3)
    )
    actual = collect_tuples(find_docs_with_shared_passages(docs, width), "doc_id")
    assert set(actual) == expected and 100 < len(actual) == len(expected) < 140
    assert find_docs_with_shared_passages(docs.limit(0), width).isEmpty()
