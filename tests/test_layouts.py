"""Tests that storage layouts enable data skipping and shuffle-free joins without changing results."""

import pytest
from civiclake.functions.geometry import hilbert_index
from civiclake.sources.inputs import Inputs
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def tables(spark, large_dir) -> Inputs:
    return Inputs(spark, large_dir)


@pytest.fixture
def fixed_plans(configure):
    """Disable adaptive query execution so that scans are the leaf nodes of the physical plan."""
    configure({"spark.sql.adaptive.enabled": "false"})


def execute_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan()


def count_scanned_rows(df) -> int:
    return (
        execute_plan(df).collectLeaves().head().metrics().apply("numOutputRows").value()
    )


def test_consecutive_hilbert_cells_are_adjacent(spark):
    cells_df = spark.range(256).selectExpr("id div 16 AS x", "id % 16 AS y")
    path = cells_df.orderBy(
        hilbert_index("x * 22.5D - 170", "y * 22.5D - 170")
    ).collect()
    assert {abs(a.x - b.x) + abs(a.y - b.y) for a, b in zip(path, path[1:])} == {1}
