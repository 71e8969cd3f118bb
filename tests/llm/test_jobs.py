"""Tests that jobs match their equivalent SQL, where one exists, and run from the command line."""

import pytest

from civiclake.llm.__main__ import JOBS, main
from civiclake.llm.jobs import equivalent_sql
from tests.support import assert_same_rows, run_sql, read_source_rows, collect_tuples


@pytest.mark.parametrize(
    "name",
    [
        "repeated_spans",
        "near_duplicate_groups",
        "texts_without_boilerplate",
        "benchmark_search_results",
    ],
)
def test_job_matches_equivalent_sql(spark, data_dir, name):
    expected = run_sql(equivalent_sql(name), data_dir, ["documents", "benchmark"])
    assert_same_rows(JOBS[name](spark, data_dir).toArrow().to_pylist(), expected)


def test_cli_writes_one_row_per_document(spark, tiny_dir, tmp_path):
    output_path = str(tmp_path / "licenses")
    main(["document_licenses", tiny_dir, output_path])
    expected = sorted(
        (row["doc_id"],) for row in read_source_rows(tiny_dir, "documents")
    )
    assert collect_tuples(spark.read.parquet(output_path), "doc_id") == expected
