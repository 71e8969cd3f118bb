"""Tests for upserts, insert-if-absent, surrogate keys and connected components."""

import random
from collections import defaultdict
from datetime import datetime

import pytest

from civiclake.operators.graph import resolve_chain_ends, connected_components
from civiclake.operators.merge import (
    assign_surrogate_keys,
    insert_if_absent,
    with_audit_timestamps,
    upsert,
)
from tests import plain
from tests.support import create_df, collect_tuples

pytestmark = pytest.mark.usefixtures("spread")


def test_upsert_overwrites_with_nulls_and_sets_audit_timestamps(spark):
    earlier = datetime(2020, 1, 1)
    now = datetime(2026, 2, 1)
    target_df = create_df(
        spark,
        "k int, v string, extra int, created_at timestamp_ntz, updated_at timestamp_ntz",
        [(key, "old", 5, earlier, earlier) for key in (None, 1, 2)],
    )
    batch_df = create_df(
        spark, "k int, v string", [(None, "old"), (1, None), (3, "new")]
    )
    assert collect_tuples(
        with_audit_timestamps(
            upsert(target_df, batch_df, ["k"], on_insert={"extra": "0"}), now
        )
    ) == [
        (None, "old", 5, earlier, now, "atualizado"),
        (1, None, 5, earlier, now, "atualizado"),
        (2, "old", 5, earlier, earlier, "mantido"),
        (3, "new", 0, now, now, "inserido"),
    ]


def test_upsert_ignores_rows_that_are_not_newer(spark):
    target_df = create_df(
        spark, "k int, day int, v string", [(key, 5, "old") for key in (1, 2, 3)]
    )
    batch_df = create_df(
        spark, "k int, day int, v string", [(1, 4, "new"), (2, 5, "new"), (3, 6, "new")]
    )
    merged_df = upsert(target_df, batch_df, ["k"], recency=["day"])
    assert collect_tuples(merged_df, "k", "v", "acao") == [
        (1, "old", "ignorado"),
        (2, "old", "ignorado"),
        (3, "new", "atualizado"),
    ]


def test_upsert_supports_partial_column_updates(spark):
    target_df = create_df(spark, "k int, a int, b int", [(1, 10, 20)])
    batch_df = create_df(
        spark,
        "k int, a int, b int, given array<string>",
        [(1, None, None, ["a"]), (2, None, 7, ["b"])],
    )
    assert collect_tuples(
        upsert(target_df, batch_df, ["k"], delivered="given"), "k", "a", "b"
    ) == [(1, None, 20), (2, None, 7)]


def test_surrogate_keys_continue_from_existing_maximum(spark):
    existing_df = create_df(spark, "sk long, k string", [(7, "a"), (3, None)])
    batch_df = create_df(
        spark, "id long, k string", [(1, "a"), (2, "z"), (3, None), (4, "b"), (5, "z")]
    )
    assert collect_tuples(
        assign_surrogate_keys(batch_df, existing_df, ["k"], "id", "sk")
    ) == [(8, "z"), (9, "b")]
    assert collect_tuples(assign_surrogate_keys(batch_df, None, ["k"], "id", "sk")) == [
        (1, "a"),
        (2, "z"),
        (3, None),
        (4, "b"),
    ]


def inserted_ids(spark, rows, stored=None, **options):
    schema = "id long, a int, b int"
    existing_df = None if stored is None else create_df(spark, schema, stored)
    inserted_df = insert_if_absent(
        create_df(spark, schema, rows), existing_df, [["a"], ["b"]], "id", **options
    )
    return [row_id for (row_id,) in collect_tuples(inserted_df, "id")]


def test_skipped_rows_and_null_keys_do_not_cause_conflicts(spark):
    rows = [
        (1, 1, 10),
        (2, 2, 10),
        (3, 2, 20),
        (4, None, None),
        (5, None, None),
        (6, 10, 1),
    ]
    assert inserted_ids(spark, rows) == [1, 3, 4, 5, 6]
    assert inserted_ids(spark, rows, stored=[(99, 1, None)]) == [2, 4, 5, 6]


def conflict_cases():
    rng = random.Random(3)
    return {
        "one long chain": [(n, n // 2, (n + 1) // 2) for n in range(3000)],
        "tangle": [
            (n, rng.randrange(300), rng.choice([None, *range(300)])) for n in range(800)
        ],
        "hot key": [(n, 0 if n % 3 == 0 else n, n // 2) for n in range(900)],
    }


@pytest.mark.parametrize("case", conflict_cases())
def test_insert_if_absent_matches_sequential_inserts(spark, case):
    rows = conflict_cases()[case]
    conflicts = plain.insert_sequentially({row_id: keys for row_id, *keys in rows})
    assert inserted_ids(spark, rows) == [
        row_id for row_id, conflict in conflicts.items() if conflict is None
    ]


def test_conflict_chain_exceeding_task_limit_is_resolved_in_ranges(spark):
    chain = conflict_cases()["one long chain"][:300]
    assert inserted_ids(spark, chain, keys_per_task=250) == list(range(0, 300, 2))


def graph_cases():
    rng = random.Random(4)
    random_edges = [tuple(rng.sample(range(400, 2000), 2)) for _ in range(700)]
    return {
        "one long chain": [(n, n + 1) for n in range(5000)],
        "hub and scraps": [(0, n) for n in range(500)] + random_edges,
        "nothing": [],
    }


@pytest.mark.parametrize("case", graph_cases())
def test_components_are_independent_of_edge_partitioning(spark, case):
    edges = graph_cases()[case]
    labels = connected_components(
        create_df(spark, "a long, b long", edges), max_arcs=200
    ).collect()
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == plain.components(edges)
    assert all(label in members for label, members in nodes_by_component.items())
    assert len(labels) == sum(map(len, nodes_by_component.values()))


def test_components_do_not_require_adaptive_execution(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    labels_df = connected_components(spark.range(2000).selectExpr("id", "id + 1"))
    assert collect_tuples(labels_df, "count(*)", "count(DISTINCT component)") == [
        (2001, 1)
    ]


def test_small_graph_is_contracted_before_coalescing_to_one_partition(
    spark, monkeypatch
):
    edges_df = spark.range(10_000).selectExpr("id % 100 AS a", "100 + id DIV 100 AS b")
    coalesced_counts = []
    original_coalesce = type(edges_df).coalesce
    monkeypatch.setattr(
        type(edges_df),
        "coalesce",
        lambda df, n: coalesced_counts.append(df.count()) or original_coalesce(df, n),
    )
    assert collect_tuples(
        connected_components(edges_df), "count(*)", "count(DISTINCT component)"
    ) == [(200, 1)]
    assert sum(coalesced_counts) < 200


def test_chains_resolve_to_terminal_node_or_null_on_cycle(spark):
    links = [(1, 2), (2, 3), (3, None), (4, 99), (5, 6), (6, 7), (7, 6), (8, 8), (9, 3)]
    chain_ends_df = resolve_chain_ends(
        create_df(spark, "id long, next long", links), "id", "next", "last"
    )
    assert dict(chain_ends_df.collect()) == {
        1: 3,
        2: 3,
        3: 3,
        4: 4,
        5: None,
        6: None,
        7: None,
        8: None,
        9: 3,
    }
