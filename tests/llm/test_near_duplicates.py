"""Groups of near duplicates equal those that comparing every pair gives."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from civiclake.llm import confirmation
from civiclake.llm.chosen_path import ForestConfig, candidate_clusters, plan_forest
from civiclake.llm.jobs import near_duplicate_groups
from civiclake.llm.near_duplicates import mark_near_duplicates
from civiclake.llm.shingles import TOKEN_TYPE, sketch_texts
from civiclake.scratch import spill
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import (
    get_broadcast_sides,
    create_df,
    get_plan_nodes,
    read_source_rows,
    collect_tuples,
)


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_dedup(
    texts: list[str | None], threshold_pct: int
) -> list[tuple[int, int, bool]]:
    shingle_sets, groups = list(map(shingles, texts)), list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(left & right)) and 100 * overlap >= threshold_pct * len(
            left | right
        ):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return [
        (len(shingle_set), group, group == doc_id)
        for doc_id, (shingle_set, group) in enumerate(zip(shingle_sets, groups))
    ]


def collect_dedup_decisions(marked_df) -> list[tuple[int, int, bool]]:
    return [
        (row["n_shingles"], row["component_id"], row["kept"])
        for row in collect_by_doc_id(marked_df)
    ]


def make_threshold_pairs(n_pairs: int) -> list[str]:
    """Return text pairs with a Jaccard similarity of 0.85: a 100-shingle text, then its 85-shingle prefix."""
    return [
        " ".join(generate_text(seed, 104).split()[:length])
        for seed in range(n_pairs)
        for length in (104, 89)
    ]


def compute_sketches(texts: list[str]) -> list[bytes]:
    return sketch_texts(pa.array([text.encode() for text in texts]), 5)[2]


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    words = generate_text("chain", 400).split()
    texts = make_threshold_pairs(20) + [
        " ".join(generate_text("below", 104).split()[:length]) for length in (104, 88)
    ]
    texts += [" ".join(words[start : start + 200]) for start in range(200, 0, -10)]
    texts += [
        "One two",
        "one\x0bTWO ",
        "one two one",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "",
        "",
        None,
        "x " * 50,
        "x " * 5,
    ]
    assert collect_dedup_decisions(
        mark_near_duplicates(documents(spark, texts), 0.85)
    ) == brute_force_dedup(texts, 85)


@pytest.mark.parametrize("node_size", [10, 1000])
def test_splitting_large_cluster_into_blocks_preserves_matches(
    spark, spread, node_size
):
    base = generate_text("crowd", 400)
    variant = replace_random_words(generate_text("crowd", 400), "drift", 8)
    texts = [replace_random_words(base, seed, 1 + seed % 9) for seed in range(120)] + [
        replace_random_words(variant, seed, 1) for seed in range(30)
    ]
    texts += [generate_text("copies", 50)] * 100 + [
        generate_text(seed, 30) for seed in range(50)
    ]
    expected = brute_force_dedup(texts, 85)
    assert len({group for _, group, _ in expected[:150]}) > 10
    marked_df = mark_near_duplicates(
        documents(spark, texts), 0.85, leaf_size=4, node_size=node_size, block_size=20
    )
    assert collect_dedup_decisions(marked_df) == expected


def test_long_chains_and_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    words = generate_text("chain", 9000).split()
    template = generate_text("template", 80)
    original_links = confirmation._links
    tile_row_counts = []
    texts = [" ".join(words[start : start + 100]) for start in range(0, 7200, 6)]
    texts += [f"{template} {generate_text(seed, 15)}" for seed in range(1200)]
    monkeypatch.setattr(
        confirmation,
        "_links",
        lambda tiles_df, config: tile_row_counts.append(tiles_df.count())
        or original_links(tiles_df, config),
    )
    marked_df = mark_near_duplicates(documents(spark, texts), 0.85, block_size=24)
    assert collect_by_doc_id(marked_df, "component_id") == [0] * 1200 + list(
        range(1200, 2400)
    )
    # An all-pairs comparison of the blocks in either group would shuffle every text 100 times.
    assert sum(tile_row_counts) < 12 * len(texts)


def test_member_texts_and_clusters_are_not_broadcast(spark, planned_steps):
    input_df = spark.range(6).selectExpr(
        "id AS member", "0L AS hub", "0.1 AS share", "binary('same') AS text"
    )
    members_df, _ = spill(input_df)
    clusters_df = members_df.selectExpr("member", "7L AS cluster", "6L AS size")
    tiles_df = confirmation._build_unlinked_tiles(
        members_df, spark.range(5, 6).toDF("member"), clusters_df, 10
    )
    assert collect_tuples(tiles_df, "member") == [(member,) for member in range(6)]
    assert not get_broadcast_sides(get_plan_nodes(tiles_df))
    assert not any(
        "collect_set" in side.toString() for side in get_broadcast_sides(planned_steps)
    )


def test_sketches_estimate_similarity_with_independent_tokens():
    tokens = np.array(
        [
            np.frombuffer(sketch, TOKEN_TYPE)
            for sketch in compute_sketches(make_threshold_pairs(500))
        ]
    )
    estimates = (tokens[::2] == tokens[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.85, abs=0.005)
    assert estimates.std() == pytest.approx((0.85 * 0.15 / 128) ** 0.5, rel=0.15)


def test_adding_trees_raises_recall_to_target(spark):
    sketches_df = create_df(
        spark,
        "member bigint, sketch binary",
        enumerate(compute_sketches(make_threshold_pairs(400))),
    )

    def measure_recall(forest: ForestConfig) -> float:
        return (
            candidate_clusters(sketches_df, forest, 64, 1000)
            .select("root")
            .distinct()
            .count()
            / 400
        )

    forest = plan_forest(0.85, 0.99)
    assert measure_recall(forest._replace(trees=1)) == pytest.approx(0.85**3, abs=0.08)
    assert measure_recall(forest) >= 0.99
    assert (
        forest.trees < plan_forest(0.85, 0.9999).trees < plan_forest(0.8, 0.9999).trees
    )


def test_job_matches_brute_force(spark, tiny_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_source_rows(tiny_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert collect_dedup_decisions(
        near_duplicate_groups(spark, tiny_dir)
    ) == brute_force_dedup(texts, 85)
