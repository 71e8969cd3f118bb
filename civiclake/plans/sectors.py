"""Yearly sector fact tables: health, education, employment, infrastructure, crime, environment, transfers, government.

Sums ignore nulls and return null if all inputs are null. When several themes feed one fact table, their reports are
unioned and aggregated once, which avoids a join and the row fan-out it could cause.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, when

from civiclake.functions.numbers import percentage, ratio, ratio_of_sums, sum_columns
from civiclake.operators.joins import is_key_non_null, lookup, union_all
from civiclake.operators.latest import latest_per_key
from civiclake.operators.temporal import annualize, join_as_of
from civiclake.plans.indicators import with_area
from civiclake.sources.inputs import Inputs, Tables
from civiclake.staging import (
    COUNCILLOR,
    DEPUTY_MAYOR,
    MAYOR,
    MUNICIPALITY_KEY,
    MUNICIPALITY_YEAR_KEY,
    ORDINARY_ELECTION_FILTER,
    get_annual_reports,
    get_latest_reports,
    get_theme_reports,
    with_population,
)
from civiclake.warehouse.store import Warehouse

SCHOOL_OPERATORS = {
    "municipais": "Municipal",
    "estaduais": "Estadual",
    "federais": "Federal",
    "privadas": "Privada",
}
ENROLMENT_COLUMNS = [
    f"matriculas_{stage}"
    for stage in ("creche", "pre_escola", "fundamental", "medio", "eja")
]
UTILITY_THEMES = ("saneamento", "energia", "telecom")


def build_health(tables: Tables) -> DataFrame:
    """Aggregate facilities, beds, births, deaths and infant mortality per municipality-year."""
    reports = tables["setoriais"]
    facilities = get_annual_reports(reports, "saude").withColumn(
        "estabelecimento", lit(True)
    )
    vital_columns = ["nascidos_vivos", "obitos_geral", "obitos_infantis"]
    vital_stats = annualize(
        get_latest_reports(reports, "vitais"), MUNICIPALITY_YEAR_KEY, vital_columns
    )
    return (
        union_all([facilities, vital_stats])
        .groupBy(*MUNICIPALITY_YEAR_KEY)
        .agg(
            expr("count(estabelecimento) AS total_estabelecimentos"),
            *sum_columns(
                "leitos_sus",
                "leitos_uti",
                "equipes_esf",
                "nascidos_vivos",
                "obitos_geral",
            ),
            ratio(
                "sum(obitos_infantis)", "sum(nascidos_vivos)", 6, 2, factor=1000
            ).alias("mortalidade_infantil"),
        )
    )


def build_education(tables: Tables) -> DataFrame:
    """Aggregate schools by operator, enrolment by stage and teachers per municipality-year."""
    count_exprs = [
        f"count_if(dependencia = '{value}') AS escolas_{name}"
        for name, value in SCHOOL_OPERATORS.items()
    ]
    stage_sums = [f"sum({column})" for column in ENROLMENT_COLUMNS]
    total_expr = " + ".join(f"coalesce({stage_sum}, 0)" for stage_sum in stage_sums)
    return (
        get_annual_reports(tables["setoriais"], "escola")
        .groupBy(*MUNICIPALITY_YEAR_KEY)
        .agg(
            expr("count(*) AS total_escolas"),
            *map(expr, count_exprs),
            expr(
                f"if(coalesce({', '.join(stage_sums)}) IS NULL, NULL, {total_expr}) AS matriculas_total"
            ),
            *sum_columns(*ENROLMENT_COLUMNS, "total_docentes"),
        )
    )


def build_employment(tables: Tables) -> DataFrame:
    """Aggregate monthly net hiring (CAGED register) and annual employment totals and wages (RAIS register)."""
    monthly_measures = {
        "admissoes": F.sum("admissoes"),
        "desligamentos": F.sum("desligamentos"),
        "saldo_emprego": expr("sum(admissoes) - sum(desligamentos)"),
    }
    annual_measures = {
        "estoque_empregos": F.sum("estoque_empregos"),
        "massa_salarial": F.sum("massa_salarial"),
        "salario_medio": ratio_of_sums("massa_salarial", "estoque_empregos", 10, 2),
        "total_estabelecimentos": count("*"),
    }
    is_annual = col("mes").isNull()
    return (
        get_latest_reports(tables["setoriais"], "emprego")
        .groupBy(*MUNICIPALITY_YEAR_KEY, "mes")
        .agg(
            expr("if(mes IS NULL, 'RAIS', 'CAGED') AS fonte_dado"),
            *(
                when(~is_annual, measure).alias(name)
                for name, measure in monthly_measures.items()
            ),
            *(
                when(is_annual, measure).alias(name)
                for name, measure in annual_measures.items()
            ),
        )
    )


def build_infrastructure(tables: Tables) -> DataFrame:
    """Aggregate water and sewer coverage, electricity consumption and telecom access per municipality-year."""
    coverage_rates = [
        ratio_of_sums(f"atendidos_{service}", "populacao_area", 5, 2, factor=100).alias(
            f"cobertura_{service}"
        )
        for service in ("agua", "esgoto")
    ]
    return (
        union_all(
            get_annual_reports(tables["setoriais"], theme) for theme in UTILITY_THEMES
        )
        .groupBy(*MUNICIPALITY_YEAR_KEY)
        .agg(
            *coverage_rates,
            *sum_columns(
                "consumidores_energia",
                "consumo_energia_mwh",
                "acessos_banda_larga",
                "acessos_movel",
            ),
            *(
                bool_or(column).alias(column)
                for column in ("cobertura_4g", "cobertura_5g")
            ),
        )
    )


def build_crime(tables: Tables) -> DataFrame:
    """Compute crime totals and homicides per 100,000 inhabitants per municipality-year."""
    crime_columns = ["homicidios", "roubos", "furtos"]
    annual_df = annualize(
        get_latest_reports(tables["setoriais"], "seguranca"),
        MUNICIPALITY_YEAR_KEY,
        crime_columns,
    )
    return with_population(
        annual_df.select(*MUNICIPALITY_YEAR_KEY, *crime_columns), tables["demografia"]
    ).withColumn(
        "taxa_homicidios_100k", ratio("homicidios", "populacao", 6, 2, factor=100_000)
    )


def build_environment(tables: Tables) -> DataFrame:
    """Aggregate deforestation, protected area, fires and the largest biome per municipality-year."""
    measures = sum_columns("desmatamento_km2", "area_protegida_km2", "focos_incendio")
    top_biome = "min_by(bioma, struct(-area_km2, bioma)) FILTER (WHERE bioma IS NOT NULL AND area_km2 IS NOT NULL)"
    annual_df = (
        get_annual_reports(tables["setoriais"], "ambiente")
        .groupBy(*MUNICIPALITY_YEAR_KEY, "bioma")
        .agg(*measures, *sum_columns("area_km2"))
        .groupBy(*MUNICIPALITY_YEAR_KEY)
        .agg(*measures, expr(f"{top_biome} AS bioma_predominante"))
    )
    cumulative_deforestation = (
        "sum(desmatamento_km2) OVER (PARTITION BY codigo_ibge ORDER BY ano)"
    )
    return (
        with_area(annual_df, tables["municipios"])
        .withColumn(
            "pct_area_protegida", percentage("area_protegida_km2", "area_municipio")
        )
        .selectExpr(
            *MUNICIPALITY_YEAR_KEY,
            "cast(desmatamento_km2 AS decimal(20,3)) AS desmatamento_km2",
            f"cast({cumulative_deforestation} AS decimal(20,3)) AS desmatamento_acumulado",
            "cast(area_protegida_km2 AS decimal(20,3)) AS area_protegida_km2",
            "pct_area_protegida",
            "focos_incendio",
            "bioma_predominante",
        )
    )


def build_transfers(tables: Tables) -> DataFrame:
    """Aggregate federal transfers per municipality, year and type, and count programmes with partial-year data."""
    reports = get_latest_reports(tables["setoriais"], "transferencia").filter(
        is_key_non_null(["tipo_transferencia", "valor"])
    )
    group_key = [*MUNICIPALITY_YEAR_KEY, "tipo_transferencia"]
    return (
        annualize(reports, [*group_key, "unidade"], ["valor"])
        .groupBy(*group_key)
        .agg(
            expr("cast(sum(valor) AS decimal(25,2)) AS valor"),
            expr("count(*) AS programas"),
            expr("count_if(NOT anual AND meses < 12) AS incompletos"),
        )
    )


def build_government(tables: Tables) -> DataFrame:
    """Return the government taking office the year after each ordinary election, with management survey responses."""
    dedup_key = ["ano_eleicao", "codigo_cargo", "id_parlamentar", "codigo_ibge"]
    candidacies = tables["candidaturas"].filter(
        f"{ORDINARY_ELECTION_FILTER} AND codigo_cargo IN ({MAYOR}, {DEPUTY_MAYOR}, {COUNCILLOR})"
    )
    elected = (
        latest_per_key(candidacies.filter(is_key_non_null(dedup_key)), dedup_key)
        .filter("situacao_turno = 'Eleito'")
        .groupBy("codigo_ibge", expr("smallint(ano_eleicao + 1) AS ano"))
        .agg(
            expr(
                f"max_by(id_parlamentar, id) FILTER (WHERE codigo_cargo = {MAYOR}) AS id_prefeito"
            ),
            expr(
                f"max_by(sigla_partido, id) FILTER (WHERE codigo_cargo = {MAYOR}) AS partido_prefeito"
            ),
            expr(
                f"max_by(id_parlamentar, id) FILTER (WHERE codigo_cargo = {DEPUTY_MAYOR}) AS id_vice"
            ),
            expr(f"count_if(codigo_cargo = {COUNCILLOR}) AS total_vereadores"),
        )
    )
    names = tables["pessoas"].select("id_parlamentar", "nome_completo")
    enriched = lookup(
        elected, names.toDF("id_prefeito", "nome_prefeito"), ["id_prefeito"]
    )
    enriched = lookup(
        enriched, names.toDF("id_vice", "vice_prefeito"), ["id_vice"]
    ).select(
        *MUNICIPALITY_YEAR_KEY,
        "nome_prefeito",
        "partido_prefeito",
        "vice_prefeito",
        "total_vereadores",
    )
    survey_columns = [
        "tem_plano_diretor",
        "tem_conselho_saude",
        "tem_guarda_municipal",
        "total_servidores",
    ]
    return join_as_of(
        enriched,
        get_theme_reports(tables["setoriais"], "gestao"),
        MUNICIPALITY_KEY,
        "ano",
        ["ano", "id"],
        survey_columns,
    )


def _publish_indicators(
    fact_df: DataFrame, table_name: str, warehouse_dir: str | None
) -> DataFrame:
    return Warehouse(fact_df.sparkSession, warehouse_dir).publish(
        f"indicators/{table_name}", fact_df, ["ano"]
    )


def health_indicators(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish yearly health indicators from facility reports and vital statistics."""
    return _publish_indicators(
        build_health(Inputs(spark, data_dir)), "fato_saude", warehouse_dir
    )


def education_indicators(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish yearly school, enrolment and teacher counts from the school census."""
    return _publish_indicators(
        build_education(Inputs(spark, data_dir)), "fato_educacao", warehouse_dir
    )


def employment_indicators(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish monthly net hiring, annual employment totals and mean wages."""
    return _publish_indicators(
        build_employment(Inputs(spark, data_dir)), "fato_emprego", warehouse_dir
    )


def infrastructure_indicators(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish water, electricity and telecom indicators, with one row per municipality-year."""
    return _publish_indicators(
        build_infrastructure(Inputs(spark, data_dir)),
        "fato_infraestrutura",
        warehouse_dir,
    )


def crime_rates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish yearly crime totals and the homicide rate, using the population as of that year."""
    return _publish_indicators(
        build_crime(Inputs(spark, data_dir)), "fato_seguranca", warehouse_dir
    )


def environment_indicators(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish yearly and cumulative deforestation, protected area percentage, fires and the predominant biome."""
    return _publish_indicators(
        build_environment(Inputs(spark, data_dir)), "fato_meio_ambiente", warehouse_dir
    )


def annual_transfers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish yearly federal transfers without double-counting a programme's annual and monthly reports."""
    return _publish_indicators(
        build_transfers(Inputs(spark, data_dir)), "fato_transferencia", warehouse_dir
    )


def municipal_government(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish each term's mayor, deputy mayor and council size, with management survey responses."""
    return _publish_indicators(
        build_government(Inputs(spark, data_dir)),
        "fato_gestao_municipal",
        warehouse_dir,
    )


def annual_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up employers' monthly or annual reports to municipality-year: sum flows, use the last month for stocks."""
    flow_columns = ["admissoes", "desligamentos"]
    stock_columns = ["estoque_empregos"]
    reports = get_latest_reports(Inputs(spark, data_dir)["setoriais"], "emprego")
    return (
        annualize(
            reports, [*MUNICIPALITY_YEAR_KEY, "unidade"], flow_columns, stock_columns
        )
        .groupBy(*MUNICIPALITY_YEAR_KEY)
        .agg(
            *sum_columns(*flow_columns, *stock_columns),
            expr("count(*) AS unidades"),
            expr("count_if(anual) AS unidades_anuais"),
        )
    )
