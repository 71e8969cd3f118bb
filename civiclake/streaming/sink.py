"""Exactly-once sink that writes micro-batches to a warehouse.

Streams keep their state in Spark's state store as update-mode aggregations, which partially aggregate a hot key's rows
before the shuffle. Output goes to plain tables, and each batch overwrites only the partitions that it changes.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from civiclake.operators.joins import null_safe_join
from civiclake.scratch import job_scratch, spill_with_metrics
from civiclake.streaming.feeds import Feed
from civiclake.warehouse.store import Transaction, Warehouse


def batch_time() -> Column:
    """Return the current micro-batch's start time. Spark checkpoints it, so it is stable when a batch is replayed.

    Stored in an aggregate, it distinguishes this batch's rows from those already in the state.
    """
    return current_timestamp()


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    feed: Feed,
    name: str,
    write_batch: Callable[[Transaction, DataFrame], None],
) -> StreamingQuery:
    """Start a query that writes each micro-batch with `write_batch` and commits its batch ID in the same transaction.

    State is only saved when a batch is evaluated, so `write_batch` must evaluate it fully and exactly once. Spark
    replays the last batch after a restart; if that batch was already committed, it is not written again.
    """
    stream_key = f"streams/{name}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.mark(stream_key, -1):
            batch.write.format("noop").mode("append").save()
            return
        with job_scratch(warehouse.spark), warehouse.transaction() as changes:
            write_batch(changes, batch)
            changes.set_mark(stream_key, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=feed.interval)
        if feed.interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/_{stream_key}"
    ).start()


def merge_into_partitions(
    changes: Transaction,
    batch: DataFrame,
    table: str,
    partition_by: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the partitions present in `batch` with `merge_fn(existing_df, batch_df)`.

    `partition_by` must be an integer column.
    """
    batch_df, metrics = spill_with_metrics(
        batch, touched=f"collect_set({partition_by})"
    )
    existing_df = changes.warehouse.get(table, batch_df.limit(0)).filter(
        col(partition_by).isin(list(metrics["touched"]))
    )
    changes.replace_partitions(
        table,
        merge_fn(existing_df, batch_df),
        [partition_by],
        emptied=metrics["touched"],
    )


def merge_into(
    changes: Transaction,
    batch: DataFrame,
    table: str,
    partition_by: str,
    key: Sequence[str],
) -> None:
    """Upsert `batch` into `table` on `key`. The batch must have one row per key."""

    def upsert(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return null_safe_join(
            existing_df, batch_df.select(*key), key, "left_anti"
        ).unionByName(batch_df)

    merge_into_partitions(changes, batch, table, partition_by, upsert)
