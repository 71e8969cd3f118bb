"""Load the education fact table from two independent sources: the school census and the published results."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from civiclake.loads.audit import posted_together
from civiclake.loads.runner import (
    LoadResult,
    WriteResult,
    quarantine_table_name,
    run_load,
    write_merged,
)
from civiclake.operators.joins import lookup, with_exists_flag
from civiclake.operators.latest import latest_per_key
from civiclake.operators.merge import assign_surrogate_keys, upsert
from civiclake.plans.sectors import build_education
from civiclake.scratch import spill_with_metrics
from civiclake.sources.inputs import Inputs, Tables
from civiclake.sources.literals import create_literal_df
from civiclake.staging import MUNICIPALITY_KEY, MUNICIPALITY_YEAR_KEY
from civiclake.warehouse.store import Transaction, Warehouse

EDUCATION_FACT = "curated/fato_educacao"
# The two sources have different schemas, so each has its own quarantine table.
CENSUS = f"{EDUCATION_FACT}/censo"
PUBLISHED = f"{EDUCATION_FACT}/avaliacoes"
RESULT_COLUMNS = (
    "ideb_anos_iniciais",
    "ideb_anos_finais",
    "taxa_aprovacao",
    "taxa_abandono",
    "taxa_distorcao_idade",
)
_SCHEMA = """
    id bigint, codigo_ibge string, ano smallint, total_escolas bigint, escolas_municipais bigint,
    escolas_estaduais bigint, escolas_federais bigint, escolas_privadas bigint, matriculas_total bigint,
    matriculas_creche bigint, matriculas_pre_escola bigint, matriculas_fundamental bigint, matriculas_medio bigint,
    matriculas_eja bigint, total_docentes bigint, ideb_anos_iniciais decimal(3,1), ideb_anos_finais decimal(3,1),
    taxa_aprovacao decimal(5,2), taxa_abandono decimal(5,2), taxa_distorcao_idade decimal(5,2)"""


def _merge_education_fact(
    warehouse: Warehouse,
    tables: Tables,
    source: str,
    extract: Callable[[], DataFrame],
    build_batch: Callable[[DataFrame], DataFrame],
) -> LoadResult:
    """Upsert only the columns returned by `build_batch`, reading and rewriting only the batch's year partitions."""

    def validate(df: DataFrame) -> DataFrame:
        flagged_df = with_exists_flag(
            df, tables["municipios"].select(*MUNICIPALITY_KEY), "_known"
        )
        return flagged_df.withColumn("motivo", when(~col("_known"), "municipio")).drop(
            "_known"
        )

    def load(txn: Transaction, valid_df: DataFrame) -> WriteResult:
        target_df = warehouse.get(EDUCATION_FACT) or create_literal_df(
            warehouse.spark, [], _SCHEMA
        )
        batch_df, metrics = spill_with_metrics(
            build_batch(valid_df), years="collect_set(ano)"
        )
        new_ids = assign_surrogate_keys(
            batch_df, target_df, MUNICIPALITY_YEAR_KEY, "ano", "id"
        ).withColumnRenamed("id", "novo_id")
        merged_df = upsert(
            target_df.filter(col("ano").isin(list(metrics["years"]))),
            batch_df,
            MUNICIPALITY_YEAR_KEY,
        )
        keyed_df = lookup(merged_df, new_ids, MUNICIPALITY_YEAR_KEY).withColumn(
            "id", coalesce("id", "novo_id")
        )
        return write_merged(txn, EDUCATION_FACT, keyed_df.drop("novo_id"), ["ano"])

    return run_load(
        warehouse,
        EDUCATION_FACT,
        extract,
        validate,
        load,
        quarantine=quarantine_table_name(source),
    )


def merge_census(warehouse: Warehouse, tables: Tables) -> LoadResult:
    """Merge the school, enrollment and teacher counts from `setoriais` into `EDUCATION_FACT`."""
    return _merge_education_fact(
        warehouse, tables, CENSUS, lambda: build_education(tables), lambda df: df
    )


def merge_results(warehouse: Warehouse, tables: Tables) -> LoadResult:
    """Merge the latest `avaliacoes` row per municipality and year, including its nulls, into `EDUCATION_FACT`."""

    def get_latest_results(df: DataFrame) -> DataFrame:
        return latest_per_key(df, MUNICIPALITY_YEAR_KEY).select(
            *MUNICIPALITY_YEAR_KEY, *RESULT_COLUMNS
        )

    return _merge_education_fact(
        warehouse, tables, PUBLISHED, lambda: tables["avaliacoes"], get_latest_results
    )


def load_school_results(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    census: bool = True,
    results: bool = True,
) -> DataFrame:
    """Merge the school census, the published school results, or both into the education fact table.

    Each source updates only its own columns, so load order does not matter. Matched rows keep their id, and rows with
    an unknown municipality are quarantined. An out-of-range IDEB score is stored as published and flagged.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    tables = Inputs(spark, data_dir)
    with posted_together(warehouse):
        if census:
            merge_census(warehouse, tables)
        if results:
            merge_results(warehouse, tables)
    out_of_range_expr = (
        "(ideb_anos_iniciais NOT BETWEEN 0 AND 10) IS TRUE AS ideb_fora_da_faixa"
    )
    count_columns = ("total_escolas", "matriculas_total", "total_docentes")
    return warehouse[EDUCATION_FACT].selectExpr(
        *MUNICIPALITY_YEAR_KEY, *count_columns, *RESULT_COLUMNS, out_of_range_expr
    )
