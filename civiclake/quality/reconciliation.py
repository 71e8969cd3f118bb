"""Reconciliation checks within a source. Loads handle each inconsistency by a fixed rule; these jobs show the impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from civiclake.operators.joins import union_all
from civiclake.sources.inputs import Inputs
from civiclake.staging import (
    BALLOT_KEY,
    CANDIDATE_MUNICIPALITY_KEY,
    MUNICIPALITY_YEAR_KEY,
    VALID_VOTE_FILTER,
    get_latest_reports,
    get_latest_zone_results,
)

# The measures that are additive across months, by theme.
MONTHLY_FLOWS = {
    "transferencia": ("valor",),
    "emprego": ("admissoes", "desligamentos"),
    "seguranca": ("homicidios", "roubos", "furtos"),
    "vitais": ("nascidos_vivos", "obitos_geral", "obitos_infantis"),
}


def reconcile_vote_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the candidates whose reported total in a municipality differs from the sum of its zones."""
    return (
        get_latest_zone_results(Inputs(spark, data_dir)["votacao"])
        .filter(VALID_VOTE_FILTER)
        .groupBy(*CANDIDATE_MUNICIPALITY_KEY)
        .agg(
            expr("sum(votos) FILTER (WHERE zona_eleitoral IS NULL) AS total_informado"),
            expr(
                "sum(votos) FILTER (WHERE zona_eleitoral IS NOT NULL) AS soma_das_zonas"
            ),
            expr("count(zona_eleitoral) AS zonas"),
        )
        .withColumn("diferenca", expr("total_informado - soma_das_zonas"))
        .filter("diferenca != 0")
        .selectExpr(
            *BALLOT_KEY,
            "id_parlamentar",
            "codigo_ibge",
            "total_informado",
            "soma_das_zonas",
            "zonas",
            "diferenca",
        )
    )


def reconcile_annual_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the measures whose annual report differs from the sum of the same unit's monthly reports."""
    reports = Inputs(spark, data_dir)["setoriais"]
    series_key = [*MUNICIPALITY_YEAR_KEY, "unidade"]
    measures = union_all(
        get_latest_reports(reports, theme)
        .unpivot([*series_key, "mes"], list(flow_columns), "medida", "quantia")
        .withColumn("tema", lit(theme))
        for theme, flow_columns in MONTHLY_FLOWS.items()
    )
    return (
        measures.groupBy("tema", *series_key, "medida")
        .agg(
            expr("sum(quantia) FILTER (WHERE mes IS NULL) AS anual"),
            expr("sum(quantia) FILTER (WHERE mes IS NOT NULL) AS soma_dos_meses"),
            expr("count(quantia) FILTER (WHERE mes IS NOT NULL) AS meses"),
        )
        .filter("anual != soma_dos_meses")
    )


def resent_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the amendments duplicated under a new id, and the amounts by which the duplicates inflate the marts."""
    amendments = Inputs(spark, data_dir)["emendas"]
    business_columns = [
        column
        for column in amendments.columns
        if column not in ("id", "id_fonte", "data_carga")
    ]
    return (
        amendments.groupBy(*business_columns)
        .agg(
            expr("min(id) AS primeiro_id"),
            expr("max(id) AS ultimo_id"),
            expr("count(*) - 1 AS reenvios"),
        )
        .filter("reenvios > 0")
        .selectExpr(
            "primeiro_id",
            "ultimo_id",
            "ano_loa",
            "numero_emenda",
            "codigo_ibge",
            "reenvios",
            "cast(reenvios * valor_empenhado AS decimal(25,2)) AS empenhado_repetido",
            "cast(reenvios * valor_pago AS decimal(25,2)) AS pago_repetido",
        )
    )


def check_membership_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the party memberships that end before they start ('invertido') or overlap an earlier one ('sobreposto').

    Either makes a point-in-time party lookup depend on tie-breaking. Each window covers one person's memberships.
    """
    start_date = "coalesce(data_filiacao, DATE '0001-01-01')"
    end_date = "coalesce(data_desfiliacao, DATE '9999-12-31')"
    window_spec = "PARTITION BY id_parlamentar ORDER BY inicio, posicao ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    violation_expr = f"""CASE
        WHEN fim < inicio THEN 'invertido'
        WHEN inicio < fim AND inicio < max(fim) OVER ({window_spec}) THEN 'sobreposto'
    END"""
    return (
        Inputs(spark, data_dir)["pessoas"]
        .selectExpr("id_parlamentar", "posexplode(filiacoes) AS (indice, filiacao)")
        .selectExpr("id_parlamentar", "indice + 1 AS posicao", "filiacao.*")
        .selectExpr("*", f"{start_date} AS inicio", f"{end_date} AS fim")
        .withColumn("problema", expr(violation_expr))
        .filter("problema IS NOT NULL")
        .drop("motivo", "inicio", "fim")
    )
