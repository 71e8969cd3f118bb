"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civiclake.sources.inputs import SOURCE_SCHEMAS

_LOAD_DEFAULTS = {"data_carga": datetime(2023, 1, 1)}
_BALLOT_DEFAULTS = {
    "ano_eleicao": 2024,
    "tipo_eleicao": "Ordinária",
    "codigo_cargo": 11,
    **_LOAD_DEFAULTS,
}

# Default values for each source table's non-nullable columns (other than its id), used when a test row omits them.
NOT_NULL_DEFAULTS = {
    "dimensoes": {"tabela": "uf", "codigo": 1, "nome": "Nome"},
    "municipios": {"nome": "Vila", "codigo_uf": 11},
    "pessoas": {"id_fonte": 1},
    "candidaturas": _BALLOT_DEFAULTS,
    "votacao": {"turno": 1, **_BALLOT_DEFAULTS},
    "emendas": {"ano_loa": 2024, **_LOAD_DEFAULTS},
    "obras": {"data_referencia": date(2023, 1, 31), **_LOAD_DEFAULTS},
    "financas": {"codigo_ibge": "1100001", "ano": 2022, **_LOAD_DEFAULTS},
    "demografia": {"codigo_ibge": "1100001", "ano_referencia": 2022, **_LOAD_DEFAULTS},
    "setoriais": {
        "tema": "saude",
        "codigo_ibge": "1100001",
        "ano": 2022,
        **_LOAD_DEFAULTS,
    },
    "avaliacoes": {"codigo_ibge": "1100001", "ano": 2021, **_LOAD_DEFAULTS},
    "arquivos": {
        "id_fonte": 1,
        "conjunto": "emendas",
        "nome_arquivo": "arquivo",
        "codificacao": "UTF-8",
        "recebido_em": datetime(2025, 1, 1),
        "conteudo": b"",
    },
    "controle_carga": {"id_fonte": 1, "tabela_destino": "fato_emenda"},
}


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write source table rows to Parquet. Ids default to a sequence from 1, and omitted nullable columns to null."""
    schema = to_arrow_schema(StructType.fromDDL(SOURCE_SCHEMAS[table]))
    rows_with_defaults = [
        {schema.names[0]: row_id, **NOT_NULL_DEFAULTS[table], **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows_with_defaults, schema), path)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_sql(
    sql: str, data_dir: str | Path, tables: Iterable[str] = SOURCE_SCHEMAS
) -> list[dict]:
    """Run a query in in-process DuckDB, registering `tables` (default: all source tables) from `data_dir` as views."""
    with duckdb.connect(config={"memory_limit": "4GB"}) as connection:
        for table in tables:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        relation = connection.sql(sql)
        return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def read_source_rows(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def get_plan_nodes(df: DataFrame) -> list:
    """Return the nodes of the initial physical plan, which uses size estimates rather than runtime statistics."""
    nodes = [df._jdf.queryExecution().sparkPlan()]
    for node in nodes:
        children = node.children()
        nodes += map(children.apply, range(children.size()))
    return nodes


def get_broadcast_sides(plan_nodes: Iterable) -> list:
    """Return the build side of each broadcast hash join in `plan_nodes` (see `get_plan_nodes`)."""
    return [
        node.buildPlan()
        for node in plan_nodes
        if node.nodeName() == "BroadcastHashJoin"
    ]


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting the SQL expressions in `columns` first."""
    return sorted(
        map(tuple, (df.selectExpr(*columns) if columns else df).collect()),
        key=_sort_key,
    )


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, dict):
        return (1, [_sort_key(item) for item in value.values()])
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (1, round(value, 5) if isinstance(value, float) else value)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    strict_types = (bool, int, Decimal, datetime, date)
    return left == right and all(
        isinstance(left, value_type) == isinstance(right, value_type)
        for value_type in strict_types
    )


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that rows and column order match, ignoring row order. Only floats are compared with a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        assert all(
            _values_equal(actual_row[column], expected_row[column])
            for column in actual_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
