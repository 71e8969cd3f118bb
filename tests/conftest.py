import os
import random
from itertools import count
from pathlib import Path

import pytest

from civiclake.session import build_session
from civiclake.sources.inputs import SOURCE_SCHEMAS
from civiclake.warehouse.store import Warehouse
from tests.support import (
    NOT_NULL_DEFAULTS,
    get_plan_nodes,
    read_source_rows,
    write_table,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny queries; these four settings reduce per-query compile and logging overhead.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.sql.artifact.isolation.enabled": "false",
        # They also write thousands of tiny tables, and each local file spawns a process to set its permissions.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def spread(configure):
    """Disable automatic broadcast joins and shuffle partition coalescing so small data behaves like large data."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def planned_steps(spark, monkeypatch) -> list:
    """Capture the initial physical plan nodes of every DataFrame written during the test."""
    plan_nodes, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plan_nodes.extend(get_plan_nodes(df)) or get_writer(df)),
    )
    return plan_nodes


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def rough_dir(spark, tiny_dir, tmp_path_factory) -> str:
    """Write the smallest dataset in random order, with nulls, duplicates and hot keys covering a third of the rows."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = random.Random(5)
    skewed_columns = {
        "codigo_ibge",
        "id_parlamentar",
        "id_obra_externo",
        "cpf",
        "nome_autor",
        "nome_arquivo",
        "geom",
    }
    for table in SOURCE_SCHEMAS:
        # Rows that share an ID must remain identical, so deduplicate before mutating and re-add duplicates afterwards.
        rows = list(
            {
                next(iter(row.values())): row
                for row in read_source_rows(tiny_dir, table)
            }.values()
        )
        for column in list(rows[0])[1:]:
            hot_value = next((row[column] for row in rows if row[column]), None)
            for row in rows:
                if column in skewed_columns and rng.random() < 1 / 3:
                    row[column] = hot_value
                elif column not in NOT_NULL_DEFAULTS[table] and rng.random() < 0.05:
                    row[column] = None
        if table in ("votacao", "obras", "setoriais"):
            rows += rng.choices(rows, k=len(rows) // 10)
        if table == "dimensoes":
            rows += [
                {**row, "id": row["id"] + 1000, "nome": "Listed again"}
                for row in rows[::2]
            ]
        rng.shuffle(rows)
        write_table(output_dir / f"{table}.parquet", table, rows)
    return str(output_dir)


@pytest.fixture(params=["data_dir", "rough_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_inputs(spark, tmp_path):
    """Return a factory that writes a directory of source tables from {table: rows}. Omitted tables are empty."""
    counter = count()

    def write_inputs(**tables: list[dict]) -> str:
        input_dir = tmp_path / f"inputs-{next(counter)}"
        for table in SOURCE_SCHEMAS:
            write_table(input_dir / f"{table}.parquet", table, tables.get(table, []))
        return str(input_dir)

    return write_inputs


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
