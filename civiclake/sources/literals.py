"""Create small DataFrames from Python values."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Embed a few rows in the query plan, so reading them needs no Python worker. Omitted columns are null."""
    parsed_rows = from_json(
        lit(json.dumps(list(rows), default=str)),
        f"array<struct<{schema}>>",
        {"mode": "FAILFAST"},
    )
    return spark.range(1, numPartitions=1).select(inline(parsed_rows))
