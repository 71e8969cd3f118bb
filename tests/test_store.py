"""Tests for the table store, shared scratch storage and the load runner."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from civiclake.loads.audit import RUN_LOG
from civiclake.loads.runner import WriteResult, quarantine_table_name, run_load
from civiclake.operators.constraints import ConstraintViolation
from civiclake.plans.monitoring import load_health
from civiclake.scratch import new_scratch_path, job_scratch, get_scratch_root, spill
from civiclake.session import run_concurrently
from civiclake.warehouse import store
from civiclake.warehouse.store import Warehouse
from tests.support import create_df, collect_tuples

SCHEMA = "year smallint, v string"


def test_transactions_are_atomic(spark, warehouse):
    snapshot_df = warehouse.publish("a", create_df(spark, SCHEMA, [(1, "old")]))
    with pytest.raises(KeyboardInterrupt), warehouse.transaction() as txn:
        txn.replace("a", create_df(spark, SCHEMA, [(1, "lost")]))
        txn.replace("b", create_df(spark, SCHEMA, [(1, "lost")]))
        txn.set_mark("progress", 1)
        assert collect_tuples(txn.read("a")) == [(1, "lost")]
        raise KeyboardInterrupt
    assert (
        list(warehouse),
        warehouse.mark("progress"),
        collect_tuples(warehouse["a"]),
    ) == (["a"], None, [(1, "old")])

    warehouse.publish("a", create_df(spark, SCHEMA, [(1, "new")]))
    assert collect_tuples(Warehouse(spark, warehouse.root)["a"]) == [(1, "new")]
    assert collect_tuples(snapshot_df) == [(1, "old")]
    assert collect_tuples(spark.read.parquet(*warehouse.unused_folders()), "v") == [
        ("lost",),
        ("old",),
    ]


def test_reads_see_commits_from_other_warehouse_instances(spark, warehouse):
    for value in "abc":
        Warehouse(spark, warehouse.root).publish(
            "t", create_df(spark, SCHEMA, [(1, value)])
        )
        assert collect_tuples(warehouse["t"]) == [(1, value)]


def test_replace_partitions_does_not_rewrite_other_partitions(spark, warehouse):
    old_files = warehouse.publish(
        "t", create_df(spark, SCHEMA, [(1, "a"), (2, "b"), (None, "c")]), ["year"]
    ).inputFiles()
    with warehouse.transaction() as txn:
        assert (
            txn.append("t", create_df(spark, SCHEMA, [(2, "appended")]), ["year"]) == 1
        )
        assert (
            txn.replace_partitions(
                "t", create_df(spark, SCHEMA, [(2, "x"), (3, "y")]), ["year"]
            )
            == 2
        )
    assert collect_tuples(warehouse["t"]) == [(None, "c"), (1, "a"), (2, "x"), (3, "y")]
    assert set(old_files) & set(warehouse["t"].inputFiles()) == {
        file for file in old_files if "year=2" not in file
    }


def test_repeated_appends_trigger_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr(store, "CROWDED_FOLDERS", 3)
    first_year_files = warehouse.publish(
        "t", create_df(spark, SCHEMA, [(1, "a")]), ["year"]
    ).inputFiles()
    dir_counts = []
    for i in range(7):
        with warehouse.transaction() as txn:
            txn.append("t", create_df(spark, SCHEMA, [(2, str(i))]), ["year"])
        dir_counts.append(
            len(
                {
                    file.rpartition("/")[0]
                    for file in warehouse["t"].inputFiles()
                    if "year=2" in file
                }
            )
        )
    assert dir_counts == [1, 2, 3, 2, 3, 2, 3]
    reopened_df = Warehouse(spark, warehouse.root)["t"]
    assert collect_tuples(reopened_df.filter("year = 2"), "int(v)") == list(
        zip(range(7))
    )
    assert set(first_year_files) < set(reopened_df.inputFiles())


def test_compaction_in_concurrent_transactions_does_not_duplicate_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(store, "CROWDED_FOLDERS", 1)
    warehouse.publish("t", create_df(spark, SCHEMA, [(1, "a")]))
    with warehouse.transaction() as first_txn, warehouse.transaction() as second_txn:
        first_txn.append("t", create_df(spark, SCHEMA, [(1, "b")]))
        second_txn.append("t", create_df(spark, SCHEMA, [(1, "c")]))
    assert collect_tuples(warehouse["t"], "v") == [("a",), ("b",), ("c",)]


@pytest.mark.parametrize("partition_by", [[], ["year"]])
def test_empty_tables_preserve_schema(spark, warehouse, partition_by):
    stored_df = warehouse.publish("t", create_df(spark, SCHEMA, []), partition_by)
    assert (stored_df.dtypes, stored_df.count()) == (
        [("year", "smallint"), ("v", "string")],
        0,
    )


def test_partitions_are_sorted_by_municipality(spark, warehouse):
    df = create_df(
        spark, "year int, codigo_ibge string", [(1, code) for code in "31524"]
    )
    assert [
        row.codigo_ibge for row in warehouse.publish("t", df, ["year"]).collect()
    ] == list("12345")


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.publish("t", create_df(spark, SCHEMA, [(1, "a")]))
    with pytest.raises(ValueError, match="stored as"), warehouse.transaction() as txn:
        txn.append("t", create_df(spark, "year int, v string", [(1, "a")]))


def test_special_characters_in_paths_are_treated_literally(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "armazém de dados"))
    assert collect_tuples(
        warehouse.publish("t", create_df(spark, SCHEMA, [(1, "a b/[c]*")]), ["v"])
    ) == [(1, "a b/[c]*")]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_job_cleans_up_only_its_own_scratch_tables(spark):
    scratch_root, (existing_df, _) = Path(get_scratch_root(spark)), spill(
        spark.range(3)
    )
    paths_before = set(scratch_root.iterdir())
    with pytest.raises(OSError), job_scratch(spark):
        assert [
            count
            for _, count in run_concurrently(spark, [lambda: spill(existing_df)] * 2)
        ] == [3, 3]
        assert len(set(scratch_root.iterdir()) - paths_before) == 1
        raise OSError("disk full")
    assert set(scratch_root.iterdir()) == paths_before and existing_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_spark)


def load(
    warehouse,
    rows,
    load_fn=lambda txn, df: WriteResult(txn.replace("t", df.drop("motivo"))),
    **options,
):
    return run_load(
        warehouse,
        "t",
        extract=lambda: create_df(warehouse.spark, SCHEMA, rows),
        transform=lambda raw_df: raw_df.selectExpr(
            "*", "if(v IS NULL, 'nulo', NULL) AS motivo"
        ),
        load=load_fn,
        **options,
    ).report


def test_load_reports_and_logs_row_counts(warehouse):
    assert load(warehouse, [(1, "a")]).status == "Sucesso"
    report = load(warehouse, [(1, "a"), (2, None), (3, "c")])
    assert (
        report.registros_brutos,
        report.registros_inseridos,
        report.registros_erros,
    ) == (3, 2, 1)
    assert collect_tuples(warehouse[quarantine_table_name("t")]) == [
        (2, None, "nulo", report.id_execucao)
    ]
    assert collect_tuples(
        warehouse[RUN_LOG].filter("status = 'Parcial'"), "inicio", "fim"
    ) == [(report.inicio, report.fim)]


def test_task_retries_do_not_affect_rows_or_counts(spark, warehouse):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    source_df = spark.range(50_000, numPartitions=2).selectExpr(
        "id", "if(id % 10 = 0, 'nulo', NULL) AS motivo"
    )
    report, *_ = run_load(
        warehouse,
        "t",
        extract=lambda: source_df,
        transform=lambda raw_df: raw_df.mapInArrow(fail_first_attempt, raw_df.schema),
        load=lambda txn, valid_df: WriteResult(
            txn.append("t", valid_df.mapInArrow(fail_first_attempt, valid_df.schema))
        ),
    )
    assert (
        report.registros_brutos,
        report.registros_inseridos,
        report.registros_erros,
    ) == (50_000, 45_000, 5000)
    assert collect_tuples(warehouse["t"], "count(*)", "count(DISTINCT id)") == [
        (45_000, 45_000)
    ]


def test_failed_load_is_logged_and_rolled_back(spark, make_inputs, warehouse):
    def fail_after_writing(txn, df):
        txn.replace("t", df)
        raise OSError("disk full")

    load(warehouse, [(1, "a")])
    with pytest.raises(OSError):
        load(warehouse, [(2, "b"), (3, None)], fail_after_writing)
    with pytest.raises(ConstraintViolation):
        load(warehouse, [(2, "b"), (3, None)], strict=True)
    assert collect_tuples(warehouse["t"]) == [(1, "a")]
    assert quarantine_table_name("t") not in warehouse
    failures = collect_tuples(
        warehouse[RUN_LOG].filter("status = 'Falha'"),
        "substring_index(erro_mensagem, ':', 1)",
    )
    assert failures == [("ConstraintViolation",), ("OSError",)]
    assert collect_tuples(
        load_health(spark, make_inputs(), warehouse.root), "execucoes", "falhas"
    ) == [(3, 2)]
