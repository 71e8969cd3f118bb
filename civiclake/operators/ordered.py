"""Order-dependent operations (lag, ranks, row numbers) for groups too large for one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from civiclake.operators.joins import null_safe_join, with_group_aggregates
from civiclake.scratch import materialize


def with_lag_columns(
    rows: DataFrame,
    key: Sequence[str],
    position: str,
    columns: Mapping[str, str],
    block_size: int = 1 << 18,
) -> DataFrame:
    """Add values from the key's previous row, given as {new name: source column}; null for the key's first row.

    `position` is an integer that is unique within a key, such as an arrival number. Each key is split into blocks
    of `block_size` positions and the lag is computed within each block. Only the first and last row of each block
    share a partition in a second window, which carries values across block boundaries.
    """
    key_sql = ", ".join(key)
    lag_sql = f"lag(struct({', '.join(f'{column} AS {name}' for name, column in columns.items())}))"
    block_id = f"{position} div {block_size}"
    block_window = f"OVER (PARTITION BY {key_sql}, {block_id} ORDER BY {position})"
    boundary_partition = f"if(_previous IS NULL OR _closes_block, NULL, {block_id})"
    boundary_window = (
        f"OVER (PARTITION BY {key_sql}, {boundary_partition} ORDER BY {position})"
    )
    return (
        rows.selectExpr(
            "*",
            f"{lag_sql} {block_window} AS _previous",
            f"lead({position}) {block_window} IS NULL AS _closes_block",
        )
        .withColumn(
            "_previous", expr(f"coalesce(_previous, {lag_sql} {boundary_window})")
        )
        .select(*rows.columns, "_previous.*")
    )


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from `start`, in `order_by` order.

    Rows are range-partitioned, sorted in parallel and checkpointed to fix their positions. Only one count per
    partition is collected to the driver, to compute the partition offsets.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _slot",
        )
    )
    row_counts = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    # The lower 33 bits of a monotonically increasing id are the row's index within its partition.
    row_number_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range] + (_slot & {(1 << 33) - 1}L)"
    return partitioned_df.withColumn(name, expr(row_number_sql)).drop("_range", "_slot")


def value_distribution(
    rows: DataFrame, group: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct non-null value, for computing exact ranks and quantiles.

    `ties` counts the group's rows with that value, `below` those with a smaller one and `total` all of them.
    Running counts are computed per range partition, so the group-wide window sees only one row per partition.
    """
    histogram_df = (
        rows.filter(f"{value_col} IS NOT NULL")
        .groupBy(*group, value_col)
        .agg(expr("count(*) AS ties"))
    )
    partitioned_df = materialize(
        histogram_df.repartitionByRange(*group, value_col).withColumn(
            "_range", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group)
    offsets_df = (
        partitioned_df.groupBy(*group, "_range")
        .agg(expr("sum(ties) AS _size"))
        .select(
            *group,
            "_range",
            (F.sum("_size").over(group_window.orderBy("_range")) - col("_size")).alias(
                "_earlier"
            ),
            F.sum("_size").over(group_window).alias("total"),
        )
    )
    running_count = F.sum("ties").over(
        Window.partitionBy(*group, "_range").orderBy(value_col)
    )
    return null_safe_join(
        partitioned_df.withColumn("_so_far", running_count),
        offsets_df,
        [*group, "_range"],
    ).selectExpr(
        *group, value_col, "ties", "_earlier + _so_far - ties AS below", "total"
    )


def assign_quantile_bins(rows: DataFrame, value_col: str, num_bins: int) -> DataFrame:
    """Map each distinct value to an equal-frequency bin (`classe`), along with the bin's minimum and maximum.

    Equal values always share a bin, so a bin can be oversized or empty.
    """
    distribution_df = value_distribution(rows, [], value_col)
    binned_df = distribution_df.selectExpr(
        value_col, f"int(1 + below * {num_bins} div total) AS classe"
    )
    bounds = F.min(value_col).alias("classe_min"), F.max(value_col).alias("classe_max")
    return with_group_aggregates(binned_df, ["classe"], *bounds)
