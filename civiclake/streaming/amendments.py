"""Incrementally update the amendment summary from the daily feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first
from pyspark.sql.streaming import StreamingQuery

from civiclake.plans.marts import located_only
from civiclake.streaming.feeds import Feed
from civiclake.streaming.sink import batch_time, merge_into_partitions, start
from civiclake.warehouse.store import Transaction, Warehouse

SUMMARY_TABLE = "live/amendments_by_municipality"
_SUMMARY_KEY = ("codigo_ibge", "ano_loa")
_MEASURES = ("valor_empenhado", "valor_pago", "data_carga")


def _compute_summary_deltas(amendments_df: DataFrame) -> DataFrame:
    """Return each micro-batch's summary deltas: one row per id, author or type new to its municipality and year.

    A producer that fails partway resends its files, so an id may arrive twice. A streaming `dropDuplicates` would
    give the same rows, but it causes skew by shuffling every duplicate of a value to one task.
    """
    unpivoted_df = amendments_df.selectExpr(
        *_SUMMARY_KEY,
        *_MEASURES,
        "stack(3, id, NULL, NULL, NULL, id_parlamentar, NULL, NULL, NULL, tipo_emenda) AS (emenda, autor, tipo)",
    )
    return (
        unpivoted_df.withColumn("seen", batch_time())
        .groupBy(*_SUMMARY_KEY, "emenda", "autor", "tipo")
        .agg(
            F.min("seen").alias("seen"),
            *(first(name).alias(name) for name in _MEASURES),
        )
        .filter(col("seen") == batch_time())
        .selectExpr(
            *_SUMMARY_KEY,
            "bigint(emenda IS NOT NULL) AS total_emendas",
            "nvl2(emenda, valor_empenhado, NULL) AS total_empenhado",
            "nvl2(emenda, valor_pago, NULL) AS total_pago",
            "bigint(autor IS NOT NULL) AS total_parlamentares",
            "bigint(tipo IS NOT NULL) AS tipos_emenda",
            "data_carga AS ultima_carga",
        )
    )


def _aggregate_summary(partials_df: DataFrame) -> DataFrame:
    return partials_df.groupBy(*_SUMMARY_KEY).agg(
        expr("sum(total_emendas) AS total_emendas"),
        expr("cast(sum(total_empenhado) AS decimal(25,2)) AS total_empenhado"),
        expr("cast(sum(total_pago) AS decimal(25,2)) AS total_pago"),
        expr("sum(total_parlamentares) AS total_parlamentares"),
        expr("sum(tipos_emenda) AS tipos_emenda"),
        expr("max(ultima_carga) AS ultima_carga"),
    )


def follow_amendments(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Merge each micro-batch into `SUMMARY_TABLE` with exact distinct author and type counts. Late rows are kept."""

    def process_batch(transaction: Transaction, deltas_df: DataFrame) -> None:
        merge_into_partitions(
            transaction,
            _aggregate_summary(deltas_df),
            SUMMARY_TABLE,
            "ano_loa",
            lambda existing_df, updates_df: _aggregate_summary(
                existing_df.unionByName(updates_df)
            ),
        )

    amendments_df = located_only(feed.read(warehouse.spark, "emendas"))
    return start(
        _compute_summary_deltas(amendments_df),
        warehouse,
        feed,
        "amendments",
        process_batch,
    )


def stream_amendment_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream amendments into a summary per municipality and budget year, without full refreshes."""
    warehouse = Warehouse(spark, warehouse_dir)
    follow_amendments(
        warehouse, Feed.of_table(data_dir, "emendas", files_per_batch)
    ).awaitTermination()
    return warehouse[SUMMARY_TABLE]
