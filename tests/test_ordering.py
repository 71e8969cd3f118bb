"""Tests for order-dependent and temporal operators."""

import random
from collections import Counter
from datetime import date

import pytest

from civiclake.operators.latest import join_latest, top_per_key
from civiclake.operators.nesting import nest_children, paginate_children
from civiclake.operators.ordered import (
    add_row_numbers,
    assign_quantile_bins,
    value_distribution,
    with_lag_columns,
)
from civiclake.operators.temporal import (
    annualize,
    build_history,
    join_as_of,
    join_valid_version,
)
from tests.support import create_df, collect_tuples

pytestmark = pytest.mark.usefixtures("spread")


def test_join_latest_takes_all_columns_from_latest_row(spark):
    places_df = create_df(spark, "place int", [(1,), (2,)])
    facts_df = create_df(
        spark,
        "place int, year int, people int",
        [(1, 2021, 100), (1, 2022, None), (1, None, 5)],
    )
    joined_df = join_latest(
        places_df, facts_df, ["place"], ["year"], ["year", "people"]
    )
    assert collect_tuples(joined_df) == [(1, 2022, None), (2, None, None)]


def test_top_per_key_can_keep_ties_at_same_rank(spark):
    scores_df = create_df(spark, "k int, score int", [(1, 9), (1, 8), (1, 8), (1, 7)])
    top_df = top_per_key(scores_df, ["k"], "score DESC", 2, "position", keep_ties=True)
    assert collect_tuples(top_df, "position", "score") == [(1, 9), (2, 8), (2, 8)]


@pytest.mark.parametrize("block_size", [1, 2, 7, 10_000])
def test_lag_crosses_block_boundaries(spark, block_size):
    rng = random.Random(block_size)
    positions = sorted(rng.sample(range(-100, 400), 200))
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), n, rng.choice([n * 10, None]))
        for n in positions
    ]
    previous_by_key, expected = {}, []
    for key, position, value in rows:
        expected.append((position, *previous_by_key.get(key, (None, None))))
        previous_by_key[key] = position, value
    df = create_df(spark, "k string, n long, value long", rows)
    result_df = with_lag_columns(
        df, ["k"], "n", {"n_before": "n", "value_before": "value"}, block_size
    )
    assert collect_tuples(result_df, "n", "n_before", "value_before") == expected


@pytest.mark.parametrize("size", [0, 1, 1000])
def test_row_numbers_are_contiguous_across_partitions(spark, size):
    values = random.Random(1).sample(range(10**12), size)
    result_df = add_row_numbers(
        create_df(spark, "v long", zip(values)).repartition(5), ["v"], "n", start=11
    )
    assert collect_tuples(result_df, "n", "v") == list(
        enumerate(sorted(values), start=11)
    )


def test_value_distribution_counts_across_range_partitions(spark):
    rng = random.Random(2)
    rows = [(rng.choice([1, 1, 1, 2, None]), rng.randrange(80)) for _ in range(600)]
    group_sizes = Counter(group for group, _ in rows)
    expected = {
        (
            group,
            value,
            ties,
            sum(g == group and v < value for g, v in rows),
            group_sizes[group],
        )
        for (group, value), ties in Counter(rows).items()
    }
    result_df = value_distribution(
        create_df(spark, "g int, v int", [*rows, (1, None)]), ["g"], "v"
    )
    assert set(collect_tuples(result_df)) == expected


def test_equal_values_share_a_quantile_bin(spark):
    values_df = create_df(spark, "v int", zip([1, 1, 1, 1, 1, 2, 3, 4, 5, 6]))
    expected = [
        (1, 1, 1, 1),
        (2, 3, 2, 2),
        (3, 4, 3, 4),
        (4, 4, 3, 4),
        (5, 5, 5, 6),
        (6, 5, 5, 6),
    ]
    assert collect_tuples(assign_quantile_bins(values_df, "v", 5)) == expected


def test_as_of_join_never_matches_future_rows(spark):
    left_df = create_df(
        spark,
        "k int, year int",
        [(1, 2009), (1, 2010), (1, 2021), (1, 2030), (1, None), (None, 2030)],
    )
    series_rows = [
        (1, 2010, 1, "a"),
        (1, 2010, 2, "b"),
        (1, 2022, 3, None),
        (None, 2000, 4, "x"),
    ]
    series_df = create_df(spark, "k int, since int, id int, v string", series_rows)
    joined_df = join_as_of(
        left_df, series_df, ["k"], "year", ["since", "id"], ["id", "v"]
    )
    assert collect_tuples(joined_df) == [
        (None, 2030, None, None),
        (1, None, None, None),
        (1, 2009, None, None),
        (1, 2010, 2, "b"),
        (1, 2021, 2, "b"),
        (1, 2030, 3, None),
    ]


@pytest.mark.parametrize("inclusive_end, on_last_day", [(False, None), (True, 2)])
def test_join_valid_version_prefers_version_starting_on_boundary_date(
    spark, inclusive_end, on_last_day
):
    early = date(2001, 1, 1)
    cutover = date(2020, 1, 1)
    end = date(2022, 1, 1)
    left_df = create_df(
        spark,
        "k string, day date",
        [("P", early), ("P", cutover), ("P", cutover), ("P", end), ("P", None)],
    )
    periods = [("P", 1, None, cutover), ("P", 3, cutover, end), ("P", 2, cutover, end)]
    versions_df = create_df(spark, "k string, id int, a date, b date", periods)
    joined_df = join_valid_version(
        left_df, versions_df, ["k"], "day", ("a", "b"), "id", inclusive_end
    )
    assert collect_tuples(joined_df, "day", "id") == [
        (None, None),
        (early, 1),
        (cutover, 2),
        (cutover, 2),
        (end, on_last_day),
    ]


def test_build_history_starts_new_version_on_each_change(spark):
    snapshots_df = create_df(
        spark,
        "k int, day int, s string",
        [(1, n, s) for n, s in enumerate([None, None, "a", "b", "b", "a"])],
    )
    assert collect_tuples(
        build_history(snapshots_df, ["k"], "day", ["s"]).drop("k")
    ) == [
        (1, None, 0, 2, 2),
        (2, "a", 2, 3, 1),
        (3, "b", 3, 5, 2),
        (4, "a", 5, None, 1),
    ]


def test_annual_reports_take_precedence_over_monthly_reports(spark):
    months = [(1, 10, 7), (2, 20, 8), (3, None, None)]
    rows = [(key, *month) for key in "abc" for month in months] + [
        ("a", None, 120, 9),
        ("c", None, None, None),
    ]
    annual_df = annualize(
        create_df(spark, "k string, mes int, flow int, stock int", rows),
        ["k"],
        ["flow"],
        ["stock"],
    )
    assert collect_tuples(annual_df) == [
        ("a", 120, 9, True, 3),
        ("b", 30, 8, False, 3),
        ("c", None, None, True, 3),
    ]


def test_nest_children_sorts_children_without_join_fan_out(spark):
    parents_df = create_df(spark, "k int", [(1,), (2,)])
    children_df = create_df(spark, "k int, id int", [(1, 5), (1, 4), (3, 6), (None, 7)])
    nested_df = nest_children(
        parents_df, "k", {"first": children_df, "second": children_df}
    )
    assert collect_tuples(nested_df, "k", "first.id", "second.id") == [
        (1, [4, 5], [4, 5]),
        (2, [], []),
    ]


def test_pagination_includes_each_child_exactly_once(spark):
    children_df = create_df(
        spark, "k int, id int", [(1, n) for n in range(7, 0, -1)] + [(2, 9)]
    )
    pages = collect_tuples(
        paginate_children(children_df, "k", "items", 3),
        "k",
        "pagina",
        "paginas",
        "items.id",
    )
    assert pages == [
        (1, 1, 3, [1, 2, 3]),
        (1, 2, 3, [4, 5, 6]),
        (1, 3, 3, [7]),
        (2, 1, 1, [9]),
    ]
