"""Streaming ingestion of landed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from civiclake.loads.files import with_fingerprint
from civiclake.scratch import spill_with_metrics
from civiclake.staging import FILE_NAME_KEY
from civiclake.streaming.feeds import Feed, reread_batch_files
from civiclake.streaming.sink import batch_time, merge_into, start
from civiclake.warehouse.store import Transaction, Warehouse

RAW_FILES_TABLE = "raw/arquivos"


def follow_files(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Stream files into `RAW_FILES_TABLE`, keeping the lowest id per source and file name, whatever the arrival order.

    Streaming state stores that id for each name, but no file content. New names are appended. A source's partition is
    rewritten only when a lower id arrives late and replaces the existing file.
    """

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        earliest_df, metrics = spill_with_metrics(
            batch_df, files="collect_set(feed_file)", late="count_if(displaces)"
        )
        incoming_df = reread_batch_files(warehouse.spark, "arquivos", metrics["files"])

        def select_files(condition: str) -> DataFrame:
            return with_fingerprint(
                incoming_df.join(
                    earliest_df.filter(condition), "id", "left_semi"
                ).dropDuplicates(["id"])
            )

        if metrics["late"]:
            merge_into(
                transaction,
                select_files("displaces"),
                RAW_FILES_TABLE,
                "id_fonte",
                FILE_NAME_KEY,
            )
        transaction.append(RAW_FILES_TABLE, select_files("NOT displaces"), ["id_fonte"])

    min_ids_df = (
        feed.read(warehouse.spark, "arquivos")
        .withColumn("seen", batch_time())
        .groupBy(*FILE_NAME_KEY)
        .agg(
            expr("min(struct(id, seen, feed_file)) AS lowest"),
            expr("min(seen) AS held_since"),
        )
        .filter(col("lowest.seen") == batch_time())
        .selectExpr(
            "lowest.id", "lowest.feed_file", "held_since != lowest.seen AS displaces"
        )
    )
    return start(min_ids_df, warehouse, feed, "files", process_batch)


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream landed files into the raw table, deduplicating by source and file name, and list the ingested files."""
    warehouse = Warehouse(spark, warehouse_dir)
    follow_files(
        warehouse, Feed.of_table(data_dir, "arquivos", files_per_batch)
    ).awaitTermination()
    return warehouse[RAW_FILES_TABLE].select(
        "id", *FILE_NAME_KEY, "recebido_em", "tamanho", "hash_arquivo"
    )
