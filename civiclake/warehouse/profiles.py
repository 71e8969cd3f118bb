"""Maintain only the municipality profile's tables, by upserting each input batch directly into the star schema.

This is a lightweight alternative to `update_warehouse`: input batches are not retained, so the last write wins.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from civiclake.functions.text import fold
from civiclake.loads.audit import posted_together
from civiclake.operators.latest import latest_per_key
from civiclake.plans import marts
from civiclake.plans.indicators import build_demography, fiscal_measures
from civiclake.session import run_concurrently
from civiclake.sources.inputs import Inputs
from civiclake.staging import (
    MUNICIPALITY_YEAR_KEY,
    get_latest_filings,
    get_theme_reports,
)
from civiclake.warehouse.schema import TABLES
from civiclake.warehouse.setup import create_warehouse, seed_dimensions
from civiclake.warehouse.star import merge, with_children, with_parents
from civiclake.warehouse.store import Warehouse

# Columns populated by the warehouse rather than taken from the source.
_WAREHOUSE_MANAGED_COLUMNS = {"id", "created_at", "updated_at"}

# Columns from each fact table to include in a municipality's yearly series.
_SERIES_COLUMNS = {
    "fato_demografia": (
        "ano_referencia",
        "fonte_dado",
        "populacao_total",
        "pib_per_capita",
    ),
    "fato_financas": ("ano", "receita_total", "despesa_total", "capag"),
    "fato_gestao_municipal": ("ano", "nome_prefeito", "partido_prefeito"),
}


def _merge_declared_columns(warehouse: Warehouse, name: str, rows: DataFrame) -> None:
    table = TABLES[name]
    merge_columns = [
        column
        for column in table.columns
        if column in rows.columns and column not in _WAREHOUSE_MANAGED_COLUMNS
    ]
    if not rows.isEmpty():
        merge(
            warehouse, name, rows.select(merge_columns), table.natural_key, strict=False
        )


def merge_profile_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert municipalities and their demographic, finance and governance facts, and return each one's yearly series.

    An input directory containing `dimensoes` first creates and seeds the star schema; later ones may contain any of
    the other tables. A row that violates a constraint is quarantined, leaving the existing version unchanged. Existing
    rows keep their IDs, only the years present in the input are overwritten, and the marts are then refreshed from the
    star schema.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    read_source = Inputs(spark, data_dir).or_empty
    if "dim_municipio" not in warehouse or not read_source("dimensoes").isEmpty():
        create_warehouse(spark, data_dir, warehouse.root)
        seed_dimensions(spark, data_dir, warehouse.root)

    municipalities_df = read_source("municipios").withColumn(
        "nome_normalizado", fold("nome")
    )
    with posted_together(warehouse):
        _merge_declared_columns(warehouse, "dim_municipio", municipalities_df)
        fact_dfs = {
            "fato_demografia": build_demography(
                read_source("demografia"), warehouse["dim_municipio"]
            ),
            "fato_financas": get_latest_filings(read_source("financas")).withColumns(
                fiscal_measures()
            ),
            "fato_gestao_municipal": latest_per_key(
                get_theme_reports(read_source("setoriais"), "gestao"),
                MUNICIPALITY_YEAR_KEY,
            ),
        }
        run_concurrently(
            spark,
            (
                partial(_merge_declared_columns, warehouse, name, df)
                for name, df in fact_dfs.items()
            ),
        )
    marts.refresh(warehouse, warehouse)

    municipality_uf_df = with_parents(warehouse, "dim_municipio").selectExpr(
        "codigo_ibge", "nome", "dim_uf.sigla AS uf"
    )
    series_dfs = {
        name: warehouse[name].select("codigo_ibge", *columns)
        for name, columns in _SERIES_COLUMNS.items()
    }
    return with_children(
        {"dim_municipio": municipality_uf_df, **series_dfs},
        "dim_municipio",
        list(series_dfs),
    )
