"""Analyses of budget amendments."""

from collections import ChainMap
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from civiclake.functions.numbers import sum_columns
from civiclake.loads.audit import known_runs
from civiclake.operators.joins import lookup, union_all
from civiclake.operators.latest import latest_per_key, top_per_key
from civiclake.plans.marts import located_only, summarize_amendments
from civiclake.scratch import spill
from civiclake.sources.inputs import Inputs, Tables, select_dimension
from civiclake.staging import (
    MUNICIPALITY_KEY,
    MUNICIPALITY_YEAR_KEY,
    PERSON_KEY,
    select_deduplicated_dimension,
    get_latest_works,
    with_population,
)

# HyperLogLog sketches have 2 ** HLL_PRECISION_BITS registers, for a standard error of about 0.8%.
HLL_PRECISION_BITS = 14


def filter_facts(
    fact_df: DataFrame, **allowed_values: Sequence | DataFrame
) -> DataFrame:
    """Filter to the rows where each named column has an allowed value.

    A list of values is pushed down to the scan. A single-column DataFrame, of any size, is semi-joined.
    """
    columns = fact_df.columns
    for column, values in allowed_values.items():
        if isinstance(values, DataFrame):
            fact_df = fact_df.join(values.toDF(column), column, "left_semi")
        else:
            fact_df = fact_df.filter(col(column).isin(list(values)))
    return fact_df.selectExpr(*columns)


def with_lineage(fact_df: DataFrame, tables: Tables, target: str) -> DataFrame:
    """Add each row's source and that source's last successful load into the `target` table."""
    sources_df = select_dimension(
        tables, "fonte", "id AS id_fonte", "sigla AS fonte", "orgao", "frequencia"
    )
    successful_loads_df = (
        tables["controle_carga"]
        .filter(col("tabela_destino") == target)
        .filter("status = 'Sucesso'")
    )
    latest_loads_df = latest_per_key(
        successful_loads_df, ["id_fonte"], ["executado_em", "id"]
    ).selectExpr("id_fonte", "id AS id_carga", "executado_em", "arquivo_origem")
    # Materialize the lookup so Spark knows it is small enough to broadcast, avoiding a shuffle on the skewed source key.
    lineage_df, _ = spill(sources_df.join(latest_loads_df, "id_fonte", "full"))
    return lookup(fact_df, lineage_df, ["id_fonte"])


def slice_amendments(
    spark: SparkSession,
    data_dir: str,
    municipalities: Sequence[str] | DataFrame | None = None,
    years: Sequence[int] = (2022, 2023, 2024),
    types: Sequence[str] = ("Individual", "Pix"),
    statuses: Sequence[str] = ("Paga", "Empenhada"),
) -> DataFrame:
    """Filter amendments by municipality (the state capitals by default), year, type and status."""
    tables = Inputs(spark, data_dir)
    if municipalities is None:
        municipalities = tables["municipios"].filter("capital").select("codigo_ibge")
    amendments_df = tables["emendas"].selectExpr(
        "id",
        "codigo_ibge",
        "ano_loa",
        "tipo_emenda",
        "situacao",
        "id_parlamentar",
        "valor_empenhado",
        "valor_pago",
    )
    return filter_facts(
        amendments_df,
        ano_loa=years,
        tipo_emenda=types,
        situacao=statuses,
        codigo_ibge=municipalities,
    )


def enrich_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each amendment with the names of its municipality, state, region, budget function and author.

    Falls back to the amendment's own state and author name when its municipality or author is unknown.
    """
    tables = Inputs(spark, data_dir)
    municipalities_df = tables["municipios"].selectExpr(
        "codigo_ibge", "nome AS municipio", "codigo_uf AS uf_do_municipio"
    )
    regions_df = select_deduplicated_dimension(
        tables, "regiao", "codigo AS codigo_regiao", "nome AS regiao"
    )
    states_df = select_deduplicated_dimension(
        tables, "uf", "codigo AS codigo_uf", "sigla AS uf", "codigo_regiao"
    )
    budget_functions_df = select_deduplicated_dimension(
        tables, "funcao", "codigo AS codigo_funcao", "nome AS funcao"
    )

    enriched_df = lookup(tables["emendas"], municipalities_df, MUNICIPALITY_KEY)
    enriched_df = lookup(
        enriched_df, tables["pessoas"].select(*PERSON_KEY, "nome_completo"), PERSON_KEY
    )
    enriched_df = enriched_df.withColumn(
        "codigo_uf", coalesce("uf_do_municipio", "codigo_uf")
    )
    enriched_df = lookup(
        enriched_df, lookup(states_df, regions_df, ["codigo_regiao"]), ["codigo_uf"]
    )
    return lookup(enriched_df, budget_functions_df, ["codigo_funcao"]).selectExpr(
        "id",
        "ano_loa",
        "codigo_ibge",
        "municipio",
        "uf",
        "regiao",
        "funcao",
        "coalesce(nome_completo, nome_autor) AS autor",
        "valor_pago",
    )


def amendment_lineage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Trace each amendment to its source and that source's last successful load, including warehouse loads."""
    tables = ChainMap(
        {"controle_carga": known_runs(spark, data_dir, warehouse_dir)},
        Inputs(spark, data_dir),
    )
    return with_lineage(
        tables["emendas"].select("id", "id_fonte", "data_carga"), tables, "fato_emenda"
    )


def rank_amendments(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the top municipalities by amendment payments received in each budget year. Ties share a rank."""
    paid_df = summarize_amendments(Inputs(spark, data_dir)["emendas"]).filter(
        "total_pago IS NOT NULL"
    )
    ranked_df = top_per_key(
        paid_df, ["ano_loa"], "total_pago DESC", top, "posicao", keep_ties=True
    )
    return ranked_df.select(
        "ano_loa", "codigo_ibge", "posicao", "total_emendas", "total_pago"
    )


def federal_money_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum amendment payments and the budgets of started public works per municipality-year, in total and per capita."""
    tables = Inputs(spark, data_dir)
    payments_df = located_only(tables["emendas"]).selectExpr(
        "codigo_ibge", "ano_loa AS ano", "valor_pago"
    )
    started_works_df = get_latest_works(tables["obras"]).filter(
        "data_inicio IS NOT NULL"
    )
    budgets_df = started_works_df.selectExpr(
        "codigo_ibge", "smallint(year(data_inicio)) AS ano", "valor_total"
    )
    totals_df = (
        union_all([payments_df, budgets_df])
        .groupBy(*MUNICIPALITY_YEAR_KEY)
        .agg(
            expr("coalesce(sum(valor_pago), 0) AS emendas_pagas"),
            expr("coalesce(sum(valor_total), 0) AS obras_iniciadas"),
        )
    )
    return (
        with_population(totals_df, tables["demografia"])
        .drop("ano_populacao")
        .selectExpr(
            "*", "double(emendas_pagas + obras_iniciadas) / populacao AS por_habitante"
        )
    )


def approx_amendment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct payees, municipalities and authors by year, state and type, with all subtotals.

    HLL sketches are built once, at the finest grain, and merged for the subtotals. `nivel` is the grouping ID, with
    one bit per rolled-up column: 4 for the year, 2 for the state and 1 for the type.
    """
    group_cols = ["ano_loa", "codigo_uf", "tipo_emenda"]
    distinct_cols = {
        "beneficiarios": "beneficiario_cnpj",
        "municipios": "codigo_ibge",
        "parlamentares": "id_parlamentar",
    }
    # HLL sketches ignore empty strings, so values are hashed first.
    sketches = [
        expr(
            f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {HLL_PRECISION_BITS}) AS {name}"
        )
        for name, column in distinct_cols.items()
    ]
    estimates = [
        expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
        for name in distinct_cols
    ]
    return (
        Inputs(spark, data_dir)["emendas"]
        .groupBy(*group_cols)
        .agg(expr("count(*) AS linhas"), *sketches)
        .cube(*group_cols)
        .agg(expr("int(grouping_id()) AS nivel"), *sum_columns("linhas"), *estimates)
        .select("nivel", *group_cols, "linhas", *distinct_cols)
    )
