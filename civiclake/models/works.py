"""Classifier that predicts which public works will stall."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from civiclake.models.training import classifier, fit_and_score, with_missing_flags
from civiclake.operators.joins import is_key_non_null
from civiclake.sources.inputs import Inputs
from civiclake.staging import STALLED_FILTER, WORK_KEY
from civiclake.warehouse.store import Warehouse

PREDICTORS = {
    "budget": "ln(valor_total)",
    "planned_days": "ln(date_diff(data_previsao_fim, data_inicio))",
}


def predict_stalled_works(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: str = "2023-01-01",
) -> DataFrame:
    """Predict the stall risk of each work first reported on or after `since`, using only its first report."""
    first_report = "min(struct(data_referencia, id, eixo, executor, valor_total, data_inicio, data_previsao_fim))"
    numeric_features = with_missing_flags(PREDICTORS)
    works_df = (
        Inputs(spark, data_dir)["obras"]
        .filter(is_key_non_null(WORK_KEY))
        .groupBy(*WORK_KEY)
        .agg(
            expr(f"{first_report} AS first"),
            expr(f"count_if({STALLED_FILTER}) > 0 AS paralisada"),
        )
        .select(*WORK_KEY, "first.*", "paralisada")
        .withColumns(numeric_features)
    )
    features = [*numeric_features, "eixo", "executor"]
    is_new = col("data_referencia") >= lit(since).cast("date")
    scored_df = fit_and_score(
        Warehouse(spark, warehouse_dir),
        "risco",
        classifier(features),
        training=works_df.filter(~is_new).selectExpr(
            *features, "double(paralisada) AS label"
        ),
        rows=works_df.filter(is_new),
    )
    return scored_df.select(*WORK_KEY, "paralisada", "risco")
