"""Conform rows to a table definition: defaults, types, max lengths, not-null and key constraints."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import FractionalType

from civiclake.operators.constraints import (
    flag_violations,
    flag_bad_keys,
    flag_orphans,
    find_duplicate_keys,
    find_orphan_keys,
)
from civiclake.sources.inputs import Tables
from civiclake.warehouse.schema import LOAD_TIME, TABLES, Field, Table


def apply_defaults(df: DataFrame, table: Table, load_time: datetime | str) -> DataFrame:
    """Add the columns missing from `df`, filled with their default or null. Existing nulls are left unchanged."""

    def default_literal(field: Field) -> str:
        value = load_time if field.default == LOAD_TIME else field.default
        return "NULL" if value is None else f"'{value}'"

    input_columns = set(df.columns)
    missing_fields = (
        field for field in table.fields if field.name not in input_columns
    )
    return df.selectExpr(
        "*",
        *(
            f"cast({default_literal(field)} AS {field.type}) AS {field.name}"
            for field in missing_fields
        ),
    )


def conform(df: DataFrame, table: Table) -> DataFrame:
    """Cast columns to the table's types and flag violations as '<kind>:<column>' in `motivos`.

    Extra decimals are rounded half away from zero. A value that fails to parse or overflows ('tipo') becomes null, and
    the row's input values are preserved as JSON in `original`. The other kinds are 'tamanho' (max length exceeded) and
    'nulo' (null in a required column).
    """
    schema = df.schema
    select_exprs = []
    cast_checks = {}
    constraint_checks = {}
    for field in table.fields:
        source_type = schema[field.name].dataType
        value_expr = field.name
        if source_type.simpleString() != field.type:
            if isinstance(source_type, FractionalType) and field.type.endswith("int"):
                value_expr = f"round({value_expr})"
            value_expr = f"try_cast({value_expr} AS {field.type})"
            cast_checks[f"tipo:{field.name}"] = (
                f"({field.name} IS NOT NULL AND {value_expr} IS NULL)"
            )
        if field.max_length:
            constraint_checks[f"tamanho:{field.name}"] = (
                f"length({value_expr}) > {field.max_length}"
            )
        if field.required:
            constraint_checks[f"nulo:{field.name}"] = f"{field.name} IS NULL"
        select_exprs.append(f"{value_expr} AS {field.name}")

    row_json_expr = f"to_json(struct({', '.join(table.columns)}))"
    original_expr = (
        f"if({' OR '.join(cast_checks.values())}, {row_json_expr}, NULL)"
        if cast_checks
        else "string(NULL)"
    )
    return flag_violations(df, cast_checks | constraint_checks).selectExpr(
        *select_exprs, "motivos", f"{original_expr} AS original"
    )


def check_foreign_keys(
    df: DataFrame,
    table: Table,
    parent_tables: Tables,
    key_supersets: Sequence[DataFrame] = (),
) -> DataFrame:
    """Flag every non-null foreign key that is missing from its parent table as 'orfao:<column>'.

    Each of `key_supersets` is a single-column DataFrame containing at least that column's values in `df`. Orphans are
    looked up there instead, to avoid shuffling `df` for a join with a large parent table.
    """
    supersets_by_column = {
        superset_df.columns[0]: superset_df for superset_df in key_supersets
    }
    for field in table.foreign_keys:
        parent_keys_df = parent_tables[field.parent].selectExpr(
            f"{TABLES[field.parent].primary_key} AS {field.name}"
        )
        if field.name in supersets_by_column:
            df = flag_bad_keys(
                df,
                find_orphan_keys(
                    supersets_by_column[field.name], parent_keys_df.hint("merge")
                ),
                f"orfao:{field.name}",
            )
        else:
            df = flag_orphans(df, parent_keys_df, f"orfao:{field.name}")
    return df


def check_unique_keys(
    df: DataFrame, keys: Sequence[Sequence[str]], existing_df: DataFrame
) -> DataFrame:
    """Flag rows that duplicate another new or existing row on any of `keys` as 'repetido:<columns>'."""
    flagged_df = df
    for key in keys:
        duplicate_keys_df = find_duplicate_keys(
            df.select(*key).union(existing_df.select(*key)), key
        ).select(*key)
        flagged_df = flag_bad_keys(
            flagged_df, duplicate_keys_df, f"repetido:{'+'.join(key)}"
        )
    return flagged_df
