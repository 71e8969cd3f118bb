"""Test nearest-neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest

from civiclake.llm.dimension_scan import Rotated, compute_critical_ratios, prune_pairs
from civiclake.llm.jobs import nearest_embeddings
from civiclake.llm.neighbours import build_index, search
from tests.support import create_df, read_source_rows, collect_tuples

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def recall(
    results: list[tuple], vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Return recall@k, asserting that every query has `k` results in rank order with the correct scores."""
    hits = 0
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        _, ranks, ids, reported_scores = map(
            list, zip(*(row for row in results if row[0] == query_id))
        )
        assert (
            ranks == list(range(1, k + 1))
            and reported_scores == sorted(reported_scores, reverse=True)
            and len(set(ids)) == k
        )
        assert reported_scores == pytest.approx(scores[ids], rel=1e-12)
        hits += np.count_nonzero(scores[ids] >= np.sort(scores)[-k] - 1e-12)
    assert len(results) == k * len(query_ids)
    return hits / len(results)


def test_job_meets_recall_target(spark, large_dir):
    rows = sorted(
        read_source_rows(large_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        recall(
            collect_tuples(nearest_embeddings(spark, large_dir)),
            vectors,
            range(0, len(rows), 20),
            20,
        )
        >= 0.95
    )


def test_clustered_vectors_need_few_probes_and_skewed_list_is_tiled(spark, spread):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(30, 40))[rng.integers(30, size=3000)] + 0.3 * rng.normal(
        size=(3000, 40)
    )
    vectors *= rng.uniform(0.5, 2, size=(3000, 1))
    vectors[2000:] = vectors[2000] * 3
    vectors_df = create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    index = build_index(vectors_df, k=10, sample_rows=1500)
    results = collect_tuples(
        search(index, vectors_df.filter("vec_id % 25 = 0"), k=10, tile_rows=300)
    )

    assert sum(index.list_sizes.values()) == 3000
    assert index.quantizer.probes < len(index.quantizer.centroids)
    assert recall(results, vectors, range(0, 3000, 25), 10) >= 0.95
    assert [row[2] for row in results if row[0] == 2000] == list(range(2001, 2011))


def test_exact_search_matches_brute_force_regardless_of_recall_target(spark):
    vectors = np.random.default_rng(6).integers(-3, 4, size=(1500, 40)).astype(float)
    vectors_df = create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    expected = []
    for query_id in range(0, 1500, 10):
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(vectors @ vectors[query_id])
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:10], 1)
        ]
    index = build_index(vectors_df, k=10, recall=0.3)
    assert (
        index.quantizer.probes
        < len(index.quantizer.centroids)
        == build_index(vectors_df, recall=1).quantizer.probes
    )
    assert (
        collect_tuples(
            search(
                index,
                vectors_df.filter("vec_id % 10 = 0"),
                k=10,
                significance=0.3,
                exact=True,
            )
        )
        == expected
    )


def test_half_the_dimensions_prune_most_candidates_but_few_true_neighbours():
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(40, 64)), 25, axis=0) + 0.6 * rng.normal(
        size=(1000, 64)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = vectors @ vectors.T
    score_thresholds = np.sort(scores, axis=1)[:, -10]
    first_half = Rotated(
        np.ones(1000), np.split(vectors.astype(np.float32), 4, axis=1)[:2]
    )
    critical_ratios = compute_critical_ratios([16, 32, 48, 64], 0.002)
    candidate_mask, _ = prune_pairs(
        first_half,
        first_half,
        score_thresholds,
        critical_ratios,
        np.ones((1000, 1000), bool),
    )
    assert candidate_mask.mean() < 0.05
    assert candidate_mask[scores >= score_thresholds[:, None]].mean() > 0.995


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ]
    valid_vector_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0]),
        (4, [-1.0, -1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = create_df(
        spark, VECTOR_SCHEMA, [*enumerate(invalid_vectors, 10), *valid_vector_rows]
    ).selectExpr("*", "0 AS list_id", "0 AS score")
    index = build_index(vectors_df)
    result_df = search(index, vectors_df.filter("vec_id = 1 OR vec_id >= 10"))
    assert collect_tuples(result_df) == [(1, 1, 2, 2), (1, 2, 3, 2), (1, 3, 4, -1)]
    assert (
        collect_tuples(search(index, vectors_df.limit(0)))
        == collect_tuples(search(build_index(vectors_df.limit(0)), vectors_df))
        == []
    )
