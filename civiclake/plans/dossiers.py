"""One nested record per municipality or politician, for profile pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from civiclake.functions.numbers import sum_columns
from civiclake.operators.joins import is_key_non_null, union_all
from civiclake.operators.nesting import nest_children, paginate_children
from civiclake.plans import sectors
from civiclake.sources.inputs import Inputs, Tables
from civiclake.staging import (
    CANDIDATE_KEY,
    PERSON_KEY,
    get_latest_works,
    votes_by_municipality,
)

_AMENDMENT_LIST_COLUMNS = ("codigo_ibge", "id", "ano_loa", "tipo_emenda", "valor_pago")


def municipality_dossier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality with arrays of all its filings, demographics, amendments and latest public works."""
    tables = Inputs(spark, data_dir)
    key = "codigo_ibge"
    child_dfs = {
        "financas": tables["financas"].selectExpr(
            key, "id", "ano", "receita_total", "despesa_total"
        ),
        "demografia": tables["demografia"].selectExpr(
            key, "id", "ano_referencia", "fonte_dado", "populacao_total"
        ),
        "emendas": tables["emendas"].selectExpr(*_AMENDMENT_LIST_COLUMNS),
        "obras": get_latest_works(tables["obras"]).selectExpr(
            key, "id", "id_obra_externo", "status"
        ),
    }
    return nest_children(tables["municipios"].select(key, "nome"), key, child_dfs)


def municipality_amendment_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate the dossier's amendments, for municipalities with more amendments than fit in one record."""
    tables = Inputs(spark, data_dir)
    matched_df = (
        tables["emendas"]
        .selectExpr(*_AMENDMENT_LIST_COLUMNS)
        .join(tables["municipios"], "codigo_ibge", "left_semi")
    )
    return paginate_children(matched_df, "codigo_ibge", "emendas", page_size)


def municipality_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality with yearly health, education, employment, infrastructure, crime and government series."""
    tables = Inputs(spark, data_dir)
    sector_dfs = {
        "saude": sectors.build_health(tables),
        "educacao": sectors.build_education(tables),
        "emprego": sectors.build_employment(tables),
        "infraestrutura": sectors.build_infrastructure(tables),
        "seguranca": sectors.build_crime(tables),
        "gestao": sectors.build_government(tables),
    }
    return nest_children(
        tables["municipios"].select("codigo_ibge", "nome"), "codigo_ibge", sector_dfs
    )


def _build_person_child_tables(tables: Tables) -> dict[str, DataFrame]:
    candidacy_cols = (
        "id",
        "ano_eleicao",
        "codigo_cargo",
        "sigla_partido",
        "situacao_turno",
    )
    return {
        "candidaturas": tables["candidaturas"].select(*PERSON_KEY, *candidacy_cols),
        "votacoes": votes_by_municipality(tables["votacao"])
        .groupBy(*CANDIDATE_KEY)
        .agg(*sum_columns("votos")),
        "emendas": tables["emendas"].select(
            *PERSON_KEY, "id", "ano_loa", "codigo_ibge", "valor_pago"
        ),
    }


def person_dossier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each politician with arrays of all their candidacies, vote totals per ballot and amendments."""
    tables = Inputs(spark, data_dir)
    return nest_children(
        tables["pessoas"].select(*PERSON_KEY, "nome_completo"),
        *PERSON_KEY,
        _build_person_child_tables(tables)
    )


def person_dossier_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate each politician's three arrays. `lista` names the array populated in a row; the other two are null."""
    tables = Inputs(spark, data_dir)
    child_dfs = {
        name: df.filter(is_key_non_null(PERSON_KEY))
        for name, df in _build_person_child_tables(tables).items()
    }
    pages_df = union_all(
        paginate_children(
            df, *PERSON_KEY, name, page_size, tables["pessoas"]
        ).withColumn("lista", lit(name))
        for name, df in child_dfs.items()
    )
    return pages_df.select(*PERSON_KEY, "lista", "pagina", "paginas", *child_dfs)
