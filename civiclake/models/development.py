"""Municipal development models: development index (IDHM) regression and peer group clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col

from civiclake.models.training import fit_and_score, regressor, with_missing_flags
from civiclake.operators.latest import latest_per_key
from civiclake.scratch import materialize, materialize_with_metrics
from civiclake.sources.inputs import Inputs
from civiclake.sources.literals import create_literal_df
from civiclake.staging import MUNICIPALITY_KEY, get_latest_demography
from civiclake.warehouse.store import Warehouse

PEER_SCALING = "models/peer_groups/escala"
PEER_CENTRES = "models/peer_groups/centros"
ROWS_PER_TRAINING_TASK = 500_000

INDEX_PREDICTORS = {
    "size": "ln(populacao_total)",
    "urban_share": "try_divide(if(populacao_urbana <= populacao_total, populacao_urbana, NULL), populacao_total)",
    "output_per_head": "ln(try_divide(double(pib_total), populacao_total))",
    "income": "renda_per_capita",
    "poverty": "pct_pobreza",
    "illiteracy": "taxa_analfabetismo",
    "life_expectancy": "esperanca_vida",
}
PEER_FEATURES = (
    "ln(populacao_total)",
    "double(idhm)",
    "double(gini)",
    "double(pct_pobreza)",
)
_CENTRES = "grupo int, centro array<double>"
_PRIOR = {"grupo": 0, "centro": [0] * len(PEER_FEATURES)}


def estimate_idhm(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_year: int = 2022,
) -> DataFrame:
    """Predict the development index of each demography row from `first_year` onward, training on earlier years."""
    features = with_missing_flags(INDEX_PREDICTORS)
    features_df = get_latest_demography(
        Inputs(spark, data_dir)["demografia"]
    ).withColumns(features)
    training_df = features_df.filter(
        f"ano_referencia < {first_year} AND idhm BETWEEN 0 AND 1"
    )
    scored_df = fit_and_score(
        Warehouse(spark, warehouse_dir),
        "idhm_estimado",
        regressor(features),
        training=training_df.selectExpr(*features, "double(idhm) AS label"),
        rows=features_df.filter(f"ano_referencia >= {first_year}"),
    )
    clipped_expr = "greatest(0D, least(1D, idhm_estimado)) AS idhm_estimado"
    return scored_df.selectExpr(
        "id", "codigo_ibge", "ano_referencia", "idhm", clipped_expr
    )


def cluster_municipalities(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    groups: int = 6,
    seed: int = 7,
) -> DataFrame:
    """Cluster municipalities by the population, development, inequality and poverty in their latest census.

    `distancia` is the distance to the cluster centroid, in standard deviations. The scaling parameters and centroids
    are saved; without census data, they default to identity scaling and a single centroid at the origin.
    """
    tables = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    census_df = tables["demografia"].filter(
        "fonte_dado = 'Censo' AND populacao_total > 0 AND idhm BETWEEN 0 AND 1 AND gini BETWEEN 0 AND 1 "
        "AND pct_pobreza IS NOT NULL"
    )
    latest_df = latest_per_key(census_df, MUNICIPALITY_KEY, ["ano_referencia", "id"])
    latest_df, stats = materialize_with_metrics(
        latest_df.join(tables["municipios"], "codigo_ibge", "left_semi"),
        count="count(*)",
        means=f"array({', '.join(f'avg({feature})' for feature in PEER_FEATURES)})",
        deviations=f"array({', '.join(f'stddev_pop({feature})' for feature in PEER_FEATURES)})",
    )
    if stats["count"] == 0:
        _save_peer_groups(
            warehouse,
            [(feature, 0, 1) for feature in PEER_FEATURES],
            create_literal_df(spark, [_PRIOR], _CENTRES),
        )
        return latest_df.selectExpr(
            "codigo_ibge", "ano_referencia", "0 AS grupo", "0D AS distancia"
        )
    scaling = list(zip(PEER_FEATURES, stats["means"], stats["deviations"]))
    scaled_sql = ", ".join(
        f"({sql} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for sql, mean, stddev in scaling
    )

    # Seeded k-means initialization samples by partition and row order, so make both depend only on the data.
    features_df = materialize(
        latest_df.selectExpr(
            "codigo_ibge", "ano_referencia", f"array({scaled_sql}) AS features"
        )
        .repartition(stats["count"] // ROWS_PER_TRAINING_TASK + 1, "codigo_ibge")
        .sortWithinPartitions("codigo_ibge")
    )
    vectors_df = features_df.withColumn("vector", array_to_vector(col("features")))
    clustered_df = (
        KMeans(k=groups, seed=seed, featuresCol="vector", predictionCol="grupo")
        .fit(vectors_df)
        .transform(vectors_df)
    )

    centroid = array(
        *(avg(col("features")[axis]) for axis in range(len(PEER_FEATURES)))
    )
    _save_peer_groups(
        warehouse, scaling, clustered_df.groupBy("grupo").agg(centroid.alias("centro"))
    )
    squared_distance = " + ".join(
        f"pow(features[{axis}] - centro[{axis}], 2)"
        for axis in range(len(PEER_FEATURES))
    )
    return clustered_df.join(warehouse[PEER_CENTRES], "grupo").selectExpr(
        "codigo_ibge",
        "ano_referencia",
        "grupo",
        f"sqrt({squared_distance}) AS distancia",
    )


def _save_peer_groups(
    warehouse: Warehouse, scaling: list[tuple], centroids_df: DataFrame
) -> None:
    rows = (dict(zip(("atributo", "media", "desvio"), row)) for row in scaling)
    scaling_df = create_literal_df(
        warehouse.spark, rows, "atributo string, media double, desvio double"
    )
    with warehouse.transaction() as txn:
        txn.replace(PEER_SCALING, scaling_df)
        txn.replace(PEER_CENTRES, centroids_df)
