import random
from itertools import combinations, product

import pytest
from civiclake.operators.joins import tiled_skew_join
from civiclake.operators.minhash import find_near_duplicate_names
from civiclake.operators.similarity import (
    find_closest_names,
    search,
    find_similar_names,
)
from tests import plain
from tests.support import create_df, collect_tuples


def generate_names(seed: int) -> list[str]:
    """Generate synthetic names of 1 to 60 words, each with a few random misspellings."""
    base_rng = random.Random(0)
    typo_rng = random.Random(seed)
    vocabulary = [
        "".join(base_rng.choices("abcdefghilmnor", k=base_rng.randint(1, 7)))
        for _ in range(120)
    ]
    names = {""}
    for word_count in [1] * 40 + [2, 3, 4] * 25 + [25, 30, 35, 45, 60]:
        name = " ".join(base_rng.sample(vocabulary, word_count))
        for _ in range(3):
            edit_pos = typo_rng.randrange(len(name) + 1)
            name = (
                name[:edit_pos]
                + typo_rng.choice(["", "a", "z"])
                + name[edit_pos + typo_rng.randrange(1 + word_count) :]
            )
            names.add(" ".join(sorted(set(name.split()))))
    return sorted(names)


def score_pairs(pairs, threshold):
    pairs = list(pairs)
    trigrams_by_name = {
        name: plain.trigrams(name) for name in {name for pair in pairs for name in pair}
    }
    scored = (
        (a, b, plain.similarity(trigrams_by_name[a], trigrams_by_name[b]))
        for a, b in pairs
    )
    return sorted(row for row in scored if row[2] >= threshold)


@pytest.mark.parametrize("threshold", [0.1, 0.3, 0.5, 0.6, 0.8, 1.0])
def test_similarity_join_matches_brute_force(spark, threshold):
    left, right = generate_names(1), generate_names(2)
    input_dfs = create_df(spark, "words string", zip(left * 2)), create_df(
        spark, "words string", zip(right)
    )
    assert collect_tuples(find_similar_names(*input_dfs, threshold)) == score_pairs(
        product(left, right), threshold
    )


@pytest.mark.parametrize("threshold", [0.4, 0.8])
def test_self_join_returns_each_pair_once(spark, spread, threshold):
    names = generate_names(3)
    matches_df = find_similar_names(
        create_df(spark, "words string", zip([*names, None])), None, threshold
    )
    actual = collect_tuples(
        matches_df,
        "least(words, other_words)",
        "greatest(words, other_words)",
        "similaridade",
    )
    assert actual == score_pairs(combinations(names, 2), threshold)


@pytest.mark.parametrize("threshold", [0.35, 0.6])
def test_skewed_buckets_are_split_and_tiled_without_dropping_pairs(
    spark, monkeypatch, threshold
):
    rng = random.Random(8)
    # Build synthetic names from a small vocabulary and alphabet so that every trigram is frequent.
    vocabulary = ["".join(rng.choices("abeno", k=rng.randint(1, 6))) for _ in range(60)]
    names = [
        " ".join(sorted(rng.sample(vocabulary, rng.randint(1, 4)))) for _ in range(1400)
    ]
    left, right = set(names[:700]), set(names[700:])
    input_dfs = create_df(spark, "words string", zip(left)), create_df(
        spark, "words string", zip(right)
    )
    monkeypatch.setattr("civiclake.operators.similarity.TILE_NAMES", 50)
    monkeypatch.setattr("civiclake.operators.name_buckets.PAIRS_PER_MEMBER", 0.5)
    monkeypatch.setattr("civiclake.operators.name_buckets._AT_ONCE", 2000)
    assert collect_tuples(find_similar_names(*input_dfs, threshold)) == score_pairs(
        product(left, right), threshold
    )


def test_minhash_has_high_recall_and_no_false_positives(spark):
    names = sorted({name for seed in range(6) for name in generate_names(seed)})
    matches_df = find_near_duplicate_names(
        create_df(spark, "words string", zip([*names, *names, None])), 0.8
    )
    actual = collect_tuples(
        matches_df,
        "least(words, other_words)",
        "greatest(words, other_words)",
        "similaridade",
    )
    expected = score_pairs(combinations(names, 2), 0.8)
    assert set(actual) <= set(expected)
    assert len(actual) == len(set(actual)) >= 0.98 * len(expected) > 250


def test_skew_join_distributes_hot_key_across_partitions_without_dropping_pairs(
    spark, spread
):
    df = spark.range(300).selectExpr("id", "if(id % 3 = 0, 0, id div 2 + 1) AS k")
    pairs_df = tiled_skew_join(df, df, "k", "a.id < b.id", tile_rows=10)
    expected_df = df.join(df.toDF("other", "k"), "k").filter("id < other")
    assert collect_tuples(pairs_df, "a.id", "b.id") == collect_tuples(
        expected_df, "id", "other"
    )
    assert (
        len(
            {
                partition_id
                for key, partition_id in collect_tuples(
                    pairs_df, "a.k", "spark_partition_id()"
                )
                if key == 0
            }
        )
        == 8
    )


def test_skew_join_of_different_dataframes_returns_all_pairs(spark):
    left_df = spark.range(120).selectExpr("id", "if(id % 2 = 0, 0, id) AS k")
    pairs_df = tiled_skew_join(
        left_df, left_df.filter("id < 50"), "k", "true", tile_rows=10, tasks=5
    )
    expected = [
        (a, b) for a in range(120) for b in range(50) if a == b or a % 2 == b % 2 == 0
    ]
    assert collect_tuples(pairs_df, "a.id", "b.id") == expected


def test_closest_names_match_only_within_blocking_key(spark):
    queries = generate_names(4)
    candidates = generate_names(5)
    candidates_by_area = {1: candidates[::2], None: candidates[1::7]}
    left_df = create_df(
        spark, "area int, words string", product(candidates_by_area, queries)
    )
    right_df = create_df(
        spark,
        "area int, words string",
        [(area, name) for area, names in candidates_by_area.items() for name in names],
    )
    expected = set()
    for area, names in candidates_by_area.items():
        pairs = score_pairs(product(queries, names), 0.3)
        best_scores = {
            name: score for name, _, score in sorted(pairs, key=lambda pair: pair[2])
        }
        expected |= {
            (area, name, candidate, score)
            for name, candidate, score in pairs
            if score == best_scores[name]
        }
    assert (
        set(collect_tuples(find_closest_names(left_df, right_df, 0.3, ["area"])))
        == expected
    )


def test_search_returns_top_hits_and_breaks_ties_by_key(spark):
    places_df = create_df(
        spark,
        "id int, nome string",
        [(3, "São João"), (2, "JOAO, sao"), (1, "São Joana"), (4, None), (5, "x")],
    )
    hits_df = search(places_df, "nome", ["sao joao", "zzz"], 0.3, 2, "id")
    assert collect_tuples(hits_df, "busca", "posicao", "id") == [
        ("sao joao", 1, 2),
        ("sao joao", 2, 3),
    ]
    assert search(places_df, "nome", [], 0.3, 2, "id").isEmpty()
