"""Track the current status of each public work from snapshots that may be late, corrected or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import StreamingQuery

from civiclake.loads.runner import quarantine_table_name
from civiclake.loads.works import STATE, with_key_check, with_state
from civiclake.operators.joins import is_key_non_null
from civiclake.scratch import spill_with_metrics
from civiclake.staging import STALLED_FILTER, WORK_KEY, WORK_RECENCY
from civiclake.streaming.feeds import Feed, reread_batch_files
from civiclake.streaming.sink import merge_into, start
from civiclake.warehouse.store import Transaction, Warehouse

WORK_STATUS_TABLE = "live/work_status"
_SNAPSHOT_COLUMNS = (*WORK_RECENCY, "status", "valor_executado", "pct_execucao_fisica")


def follow_works(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Start a query that upserts each work's status into `WORK_STATUS_TABLE` and quarantines rows with a null key.

    The state uses only min and max aggregates, so ordering and duplicates do not affect it. Rows with a null key are
    grouped by source file instead, and those files are re-read to quarantine them.
    """

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        updates_df, metrics = spill_with_metrics(
            batch_df, files="collect_set(feed_file)"
        )
        merge_into(
            txn,
            updates_df.filter(is_key_non_null(WORK_KEY)).drop("feed_file"),
            WORK_STATUS_TABLE,
            STATE,
            WORK_KEY,
        )
        if metrics["files"]:
            null_key_df = with_key_check(
                reread_batch_files(warehouse.spark, "obras", metrics["files"])
            ).filter(~is_key_non_null(WORK_KEY))
            txn.append(quarantine_table_name(WORK_STATUS_TABLE), null_key_df)

    key_columns = (
        when(is_key_non_null(WORK_KEY), col(column)).alias(column)
        for column in WORK_KEY
    )
    status_df = (
        feed.read(warehouse.spark, "obras")
        .groupBy(
            *key_columns,
            when(~is_key_non_null(WORK_KEY), col("feed_file")).alias("feed_file"),
        )
        .agg(
            expr(f"max(struct({', '.join(_SNAPSHOT_COLUMNS)})) AS atual"),
            expr("min(data_referencia) AS primeira_referencia"),
            expr(
                f"min(if({STALLED_FILTER}, data_referencia, NULL)) AS primeira_paralisacao"
            ),
        )
        .selectExpr(
            *WORK_KEY,
            "atual.*",
            "primeira_referencia",
            "primeira_paralisacao",
            "feed_file",
        )
    )
    return start(with_state(status_df), warehouse, feed, "works", write_batch)


def stream_work_status(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream the snapshots and return each work's current status, first report date and first stall date."""
    warehouse = Warehouse(spark, warehouse_dir)
    follow_works(
        warehouse, Feed.of_table(data_dir, "obras", files_per_batch)
    ).awaitTermination()
    return warehouse[WORK_STATUS_TABLE].drop("id", STATE)
