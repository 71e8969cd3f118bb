"""SparkSession setup for the CLI and the tests. Jobs run on the session passed to them."""

import math
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming queries keep state for every key seen, so store it on disk and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Loads receive row counts as listener events, which are dropped if the queue is full.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # A full build generates far more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 12
# A join side estimated at or below this size fits in driver memory even if it is actually 100 times larger.
MAX_ESTIMATED_BROADCAST_BYTES = 512 << 10
# Spark sizes tasks by compressed bytes, and highly repetitive data is 10 to 20 times larger in memory.
TASK_BYTES = 16 << 20

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"
_PARTITION_SIZE_KEYS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.files.maxPartitionBytes",
)
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_PARQUET_CODEC_KEY = "spark.sql.parquet.compression.codec"

_CONF_OVERRIDE_LOCK = threading.Lock()
_conf_override_counts: Counter[SparkSession] = Counter()
_conf_override_stacks: dict[SparkSession, ExitStack] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; `spark-submit` supplies the master when it is None."""
    builder = SparkSession.builder.appName("civiclake")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Within the block, broadcast a join side only if its estimate is tiny or AQE shuffle statistics show it is small.

    Spark estimates a projection's size as a fraction of the table's compressed size. The keys of a wide table with
    millions of rows can therefore be estimated at a few megabytes, and the driver holds a copy per running action.
    The session's threshold still applies to runtime sizes, and its settings are restored on exit.
    """
    with _changed(
        spark,
        _broadcast_threshold_settings(
            spark, lambda threshold: min(threshold, MAX_ESTIMATED_BROADCAST_BYTES)
        ),
    ):
        yield


@contextmanager
def compact_files(spark: SparkSession) -> Iterator[None]:
    """Within the block, compress Parquet output with Zstandard, unless the session already sets a codec.

    Files and Spark's size estimates shrink by about a third, so the static broadcast threshold is lowered to match.
    """
    settings = {
        _PARQUET_CODEC_KEY: "zstd",
        **_broadcast_threshold_settings(spark, lambda threshold: threshold * 2 // 3),
    }
    with _changed(spark, {} if spark.conf.get(_PARQUET_CODEC_KEY, None) else settings):
        yield


def num_tasks_for_bytes(num_bytes: int) -> int:
    """Return the number of tasks needed to process `num_bytes` with at most `TASK_BYTES` per task."""
    return math.ceil(num_bytes / TASK_BYTES)


@contextmanager
def bounded_tasks(spark: SparkSession, input_bytes: int = 0) -> Iterator[None]:
    """Within the block, cap the partition size of scans and rebalances at `TASK_BYTES`.

    AQE coalesces a join's small partitions, but does not split them if all are large. So if the session has too few
    shuffle partitions for `input_bytes` of uncompressed input, the initial partition count is raised.

    Blocks may overlap, including across threads. The session's settings are restored when the last one exits.
    """
    with _CONF_OVERRIDE_LOCK:
        if spark not in _conf_override_stacks:
            parse_bytes = (
                spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
            )
            size_settings = {
                key: str(min(parse_bytes(spark.conf.get(key)), TASK_BYTES))
                for key in _PARTITION_SIZE_KEYS
            }
            _conf_override_stacks[spark] = _changed(spark, size_settings)
        if (
            num_tasks := num_tasks_for_bytes(input_bytes)
        ) > spark._jsparkSession.sessionState().conf().numShufflePartitions():
            _conf_override_stacks[spark].enter_context(
                _changed(spark, {_INITIAL_PARTITIONS_KEY: str(num_tasks)})
            )
        _conf_override_counts[spark] += 1
    try:
        yield
    finally:
        with _CONF_OVERRIDE_LOCK:
            _conf_override_counts[spark] -= 1
            if not _conf_override_counts[spark]:
                del _conf_override_counts[spark]
                _conf_override_stacks.pop(spark).close()


def _broadcast_threshold_settings(
    spark: SparkSession, lower_threshold: Callable[[int], int]
) -> dict[str, str]:
    """Return settings that lower the static broadcast threshold and preserve the AQE runtime threshold."""
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return {
        _AQE_BROADCAST_THRESHOLD_KEY: spark.conf.get(_AQE_BROADCAST_THRESHOLD_KEY, None)
        or str(threshold),
        _BROADCAST_THRESHOLD_KEY: str(lower_threshold(threshold)),
    }


def _changed(spark: SparkSession, settings: Mapping[str, str]) -> ExitStack:
    """Override session settings and return an `ExitStack` that restores them when closed."""
    restore_stack = ExitStack()
    for key, value in settings.items():
        if (previous_value := spark.conf.get(key, None)) is None:
            restore_stack.callback(spark.conf.unset, key)
        else:
            restore_stack.callback(spark.conf.set, key, previous_value)
        spark.conf.set(key, value)
    return restore_stack


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle.

    All actions finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
