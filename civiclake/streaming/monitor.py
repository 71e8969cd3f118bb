"""Monitor the load log for sources with repeated failures."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from civiclake.streaming.feeds import Feed
from civiclake.streaming.sink import merge_into, start
from civiclake.warehouse.store import Warehouse

WINDOWS_TABLE = "live/load_windows"
WINDOW_LENGTH = "7 days"
# A window raises an alert when it has at least this many failures and at least half of its runs failed.
MIN_FAILURES = 3


def follow_load_log(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Upsert sliding-window run statistics into `WINDOWS_TABLE`, one row per source and window start date.

    There is no watermark, because late events must be counted. State therefore grows by one id per run, used for
    deduplication, and by one row per source and day.
    """
    windows_df = (
        feed.read(warehouse.spark, "controle_carga")
        .dropDuplicates(["id"])
        .groupBy("id_fonte", window("executado_em", WINDOW_LENGTH, "1 day"))
        .agg(
            expr("count(*) AS execucoes"),
            expr("count_if(status = 'Falha') AS falhas"),
            expr("coalesce(sum(registros_erros), 0) AS registros_erros"),
        )
        .selectExpr(
            "id_fonte",
            "date(window.start) AS inicio",
            "execucoes",
            "falhas",
            "registros_erros",
            f"falhas >= {MIN_FAILURES} AND 2 * falhas >= execucoes AS alerta",
            "year(window.start) AS ano",
        )
    )
    process_batch = partial(
        merge_into, table=WINDOWS_TABLE, partition_by="ano", key=("id_fonte", "inicio")
    )
    return start(windows_df, warehouse, feed, "load_log", process_batch)


def stream_load_monitor(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream the load log into sliding seven-day windows per source, flagging those with repeated failures."""
    warehouse = Warehouse(spark, warehouse_dir)
    follow_load_log(
        warehouse, Feed.of_table(data_dir, "controle_carga", files_per_batch)
    ).awaitTermination()
    return warehouse[WINDOWS_TABLE].drop("ano")
