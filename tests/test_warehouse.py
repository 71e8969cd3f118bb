"""Tests for creating, seeding and writing to the star schema, and refreshing its marts."""

from datetime import datetime
from decimal import Decimal

import pytest
from civiclake.warehouse.conform import apply_defaults, conform
from civiclake.warehouse.schema import TABLES
from tests.support import create_df, collect_tuples


def test_schema_defines_expected_tables_and_keys():
    column_counts = [
        2,
        5,
        18,
        8,
        16,
        5,
        6,
        4,
        8,
        7,
        16,
        13,
        21,
        22,
        36,
        34,
        10,
        20,
        27,
        20,
        18,
        13,
        12,
        18,
        6,
        10,
        14,
    ]
    assert [len(table.fields) for table in TABLES.values()] == column_counts
    assert sum(len(table.foreign_keys) for table in TABLES.values()) == 53
    assert sum(len(table.unique) for table in TABLES.values()) == 11


def test_apply_defaults_fills_missing_columns_and_preserves_explicit_nulls(spark):
    now = datetime(2026, 1, 1)
    df = apply_defaults(
        create_df(spark, "valor_pago decimal(15,2)", [(None,)]),
        TABLES["fato_emenda"],
        now,
    )
    assert collect_tuples(
        df, "valor_pago", "valor_empenhado", "situacao", "data_carga"
    ) == [(None, Decimal(0), None, now)]


def test_conform_rounds_to_column_types_and_flags_invalid_values(spark):
    table = TABLES["fato_obra_pac"]
    input_rows = [
        (Decimal("2.5"), "1234567", "2.345"),
        (Decimal(4), "12345678", "1000"),
        (Decimal(5), None, "x"),
    ]
    input_df = create_df(
        spark,
        "id decimal(3,1), codigo_ibge string, pct_execucao_fisica string",
        input_rows,
    )
    conformed_df = conform(apply_defaults(input_df, table, "2026-01-01"), table)
    assert collect_tuples(
        conformed_df,
        "id",
        "pct_execucao_fisica",
        "motivos",
        "get_json_object(original, '$.pct_execucao_fisica')",
    ) == [
        (3, Decimal("2.35"), [], None),
        (4, None, ["tamanho:codigo_ibge", "tipo:pct_execucao_fisica"], "1000"),
        (5, None, ["nulo:codigo_ibge", "tipo:pct_execucao_fisica"], "x"),
    ]
