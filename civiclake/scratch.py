"""Materialize intermediate results on the cluster's shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_job_scratch_dir: ContextVar[str | None] = ContextVar("job_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="civiclake-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the current job's scratch directory, or under the scratch root outside a job."""
    return f"{_job_scratch_dir.get() or get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated directory for the block's scratch tables, and delete it on exit.

    A job's result may still read from that directory, so write or collect the result inside the block.
    """
    scratch_dir = new_scratch_path(spark, "job")
    token = _job_scratch_dir.set(scratch_dir)
    try:
        yield
    finally:
        _job_scratch_dir.reset(token)
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once into a reliable checkpoint, truncating the lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and evaluate the named SQL aggregates over them in the same pass."""
    observed_df, observation = observe_metrics(rows, aggregates)
    return materialize(observed_df), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, rows_seen="count(*)")
    return materialized_df, metrics["rows_seen"]


def spill(rows: DataFrame) -> tuple[DataFrame, int]:
    """Write `rows` to a scratch Parquet table, and return that table and its row count.

    This is slower than a checkpoint, but Spark knows a table's actual size, while a checkpoint inherits its plan's
    size estimate. That matters in two cases. A small result can be broadcast in a join, which avoids shuffling the
    large side. And in iterative jobs, size estimates multiply at every join until query planning stalls.
    """
    spilled_df, metrics = spill_with_metrics(rows, rows_seen="count(*)")
    return spilled_df, metrics["rows_seen"]


def spill_with_metrics(rows: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
    """Spill `rows` and evaluate the named SQL aggregates over them in the same pass."""
    observed_df, observation = observe_metrics(rows, aggregates)
    path = new_scratch_path(rows.sparkSession, "spill")
    observed_df.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), observation.get


def observe_metrics(
    rows: DataFrame, aggregates: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    """Attach an observation that evaluates the named SQL aggregates during the returned DataFrame's next action."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr(sql).alias(name) for name, sql in aggregates.items())
        ),
        observation,
    )
