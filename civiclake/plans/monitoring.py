"""Monitoring reports on load runs and source data completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline

from civiclake.loads.audit import known_runs
from civiclake.operators.joins import with_group_aggregates
from civiclake.sources.inputs import Inputs
from civiclake.warehouse.calendar import calendar


def load_health(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize runs, failures, error rate and last success per source and target table, including warehouse runs."""
    group_cols = ["id_fonte", "tabela_destino"]
    last_success = expr(
        "max(executado_em) FILTER (WHERE status = 'Sucesso') AS sucesso"
    )
    non_null_filter = (
        "FILTER (WHERE registros_erros IS NOT NULL AND registros_brutos IS NOT NULL)"
    )
    return (
        with_group_aggregates(
            known_runs(spark, data_dir, warehouse_dir), group_cols, last_success
        )
        .groupBy(*group_cols)
        .agg(
            expr("count(*) AS execucoes"),
            expr("count_if(status = 'Falha') AS falhas"),
            expr("count_if(status = 'Parcial') AS parciais"),
            expr(
                f"try_divide(sum(registros_erros) {non_null_filter}, sum(registros_brutos) {non_null_filter}) AS taxa_erros"
            ),
            expr("avg(duracao_segundos) AS duracao_media"),
            expr("max(sucesso) AS ultimo_sucesso"),
            expr(
                "count_if(status = 'Falha' AND (sucesso IS NULL OR executado_em > sucesso)) AS falhas_desde"
            ),
        )
    )


def load_calendar(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    locale: str = "pt",
) -> DataFrame:
    """Count runs, failures and rows read per day from the first load to the last, including days with no runs."""
    daily_df = (
        known_runs(spark, data_dir, warehouse_dir)
        .groupBy(expr("date(executado_em) AS data"))
        .agg(
            expr("count(*) AS execucoes"),
            expr("count_if(status = 'Falha') AS falhas"),
            expr("sum(registros_brutos) AS registros_brutos"),
        )
    )
    first_day, last_day = daily_df.selectExpr("min(data)", "max(data)").first()
    calendar_df = (
        calendar(spark, first_day, last_day, locale)
        if first_day
        else calendar(spark, locale=locale).limit(0)
    )
    return calendar_df.join(daily_df, "data", "left").fillna(0, daily_df.columns[1:])


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing filing years per municipality and source, so that gaps aren't mistaken for zeros.

    A year is expected for a source if that source has any filing for it.
    """
    tables = Inputs(spark, data_dir)
    finances_df = tables["financas"].selectExpr(
        "'financas' AS tema", "codigo_ibge", "ano"
    )
    filings_df = finances_df.union(
        tables["setoriais"].select("tema", "codigo_ibge", "ano")
    ).distinct()
    filed_years_df = filings_df.groupBy("codigo_ibge", "tema").agg(
        expr("collect_list(ano) AS entregues")
    )
    # One array of years per source is small enough to attach to every municipality as a scalar subquery.
    expected_years_df = (
        filings_df.groupBy("tema")
        .agg(expr("sort_array(collect_set(ano)) AS esperados"))
        .agg(expr("collect_list(struct(tema, esperados))"))
    )
    return (
        tables["municipios"]
        .select("codigo_ibge", inline(expected_years_df.scalar()))
        .join(filed_years_df, ["codigo_ibge", "tema"], "left")
        .withColumn("entregues", expr("coalesce(entregues, array())"))
        .filter("size(entregues) < size(esperados)")
        .selectExpr(
            "codigo_ibge",
            "tema",
            "array_except(esperados, entregues) AS anos_faltantes",
            "bigint(size(entregues)) AS anos_entregues",
            "array_max(entregues) AS ultimo_ano",
        )
    )
