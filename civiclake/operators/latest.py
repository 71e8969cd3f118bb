"""Select the latest or top N rows per key.

Spark applies the limit on a ranking window within each input partition before the shuffle, so a hot key
sends only a few rows per partition to the task that ranks it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: str,
    limit: int,
    position: str,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top `limit` rows per key by the SQL ordering `order_by`, with a 1-based rank in the `position` column.

    With `keep_ties`, tied rows share a rank and leave a gap after it. Null keys are treated as equal.
    """
    rank_function = "rank" if keep_ties else "row_number"
    window = f"PARTITION BY {', '.join(key)} ORDER BY {order_by}"
    return df.withColumn(position, expr(f"{rank_function}() OVER ({window})")).filter(
        f"{position} <= {limit}"
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], recency: Sequence[str] = ("id",)
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `recency` expressions. Nulls count as oldest."""
    order_by = ", ".join(f"{expression} DESC NULLS LAST" for expression in recency)
    return top_per_key(df, key, order_by, 1, "_recency").drop("_recency")


def join_latest(
    df: DataFrame,
    fact_df: DataFrame,
    key: Sequence[str],
    recency: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Left join `columns` (SQL expressions) from the latest `fact_df` row per key; unmatched rows get nulls."""
    return df.join(
        latest_per_key(fact_df, key, recency).selectExpr(*key, *columns),
        list(key),
        "left",
    )
