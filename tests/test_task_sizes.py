"""Tests that load task sizes stay bounded, even when all rows belong to one partition."""

from civiclake import session
from tests.support import collect_tuples

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_task_size_limits_apply_until_last_overlapping_load_exits(spark):
    original_conf = spark.conf.getAll
    first_ctx = session.bounded_tasks(spark)
    second_ctx = session.bounded_tasks(spark)
    first_ctx.__enter__()
    with second_ctx:
        first_ctx.__exit__(None, None, None)
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(session.TASK_BYTES)
    assert spark.conf.getAll == original_conf
