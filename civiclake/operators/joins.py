"""Joins that let adaptive query execution (AQE) split skewed keys.

Spark splits a skewed join partition only when both sides come directly from a shuffle. A side that was
just aggregated on the join key keeps its partitioning, which would send every row of a hot key to one task.
Null-safe equality partitions on different expressions, so the (already aggregated) side is shuffled again and
the join stays splittable. No broadcast hints are used: Spark broadcasts a side when it measures it as small.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from civiclake.scratch import spill

# Approximate number of rows from each side of the join per tile.
TILE_ROWS = 1000
_SAMPLES_PER_TILE = 50


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Join on the shared `key` columns with null-safe equality, keeping the left side's key columns."""
    aliases = {column: f"_right_{column}" for column in key}
    predicates = [f"{column} <=> {alias}" for column, alias in aliases.items()] + [
        f"({condition})"
    ]
    joined_df = left.join(
        right.withColumnsRenamed(aliases), expr(" AND ".join(predicates)), how
    )
    return joined_df.drop(*aliases.values())


def is_key_non_null(key: Sequence[str]) -> Column:
    """Return a predicate that is true when all `key` columns are non-null."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in key))


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], condition: str = "true"
) -> DataFrame:
    """Left join `lookup_df` on `key`. Rows with a null or unmatched key get nulls in the added columns."""
    return null_safe_join(
        df, lookup_df.filter(is_key_non_null(key)), key, "left", condition
    )


def null_salted_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_expr: str
) -> DataFrame:
    """Like `lookup`, for a frequently null key. Null keys are salted with the SQL `salt_expr` to avoid skew."""
    salted_df = df.withColumn("_probe", coalesce(key, expr(salt_expr)))
    return lookup(
        salted_df,
        lookup_df.withColumnRenamed(key, "_probe"),
        ["_probe"],
        f"{key} IS NOT NULL",
    ).drop("_probe")


def with_exists_flag(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean `flag_col` indicating whether the row's key exists in `keys_df`, which must be deduplicated.

    The join key is all columns of `keys_df`. Null keys never match.
    """
    flagged_keys = keys_df.withColumn(flag_col, lit(True))
    return lookup(df, flagged_keys, keys_df.columns).withColumn(
        flag_col, expr(f"{flag_col} IS NOT NULL")
    )


def with_group_aggregates(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to every row. Unlike a window, this does not force a whole group into one task."""
    return null_safe_join(df, df.groupBy(*key).agg(*aggregates), key)


def tiled_skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    condition: str,
    tile_rows: int = TILE_ROWS,
    tasks: int | None = None,
) -> DataFrame:
    """Join many-to-many on `key`, aliasing the sides as `a` and `b` and distributing hot keys across tasks.

    AQE detects skew by input bytes, not output pairs. Here each side of a hot key is hashed into buckets, and each pair
    of buckets is joined in its own tile. Hot keys are detected by sampling; sampling error never drops or duplicates
    a pair. A self-join is shuffled only once. `tasks` overrides the session's number of shuffle partitions.
    """
    sample_weight = max(tile_rows // _SAMPLES_PER_TILE, 1)
    weighted_keys = union_all(
        [
            left.selectExpr(key, f"{sample_weight} AS a"),
            right.selectExpr(key, f"{sample_weight} AS b"),
        ]
    )
    bucket_counts = (
        expr(f"int(ceil(sum({side}) / {tile_rows})) AS _{side}_parts") for side in "ab"
    )
    key_stats = (
        weighted_keys.sample(1 / sample_weight, seed=0)
        .groupBy(key)
        .agg(*bucket_counts, expr("double(sum(a)) * sum(b) AS pairs"))
    )
    hot_keys, _ = spill(key_stats.filter(col("pairs") > tile_rows**2).drop("pairs"))

    def assign_tiles(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        salted_df = df.join(hot_keys, key, "left").selectExpr(
            *df.columns,
            f"pmod(hash({', '.join(df.columns)}), coalesce(_{this_side}_parts, 1)) AS _own",
            f"explode(sequence(0, coalesce(_{other_side}_parts, 1) - 1)) AS _other",
        )
        a_bucket, b_bucket = (
            ("_own", "_other") if this_side == "a" else ("_other", "_own")
        )
        if this_side == other_side:
            a_bucket = "least(_own, _other)"
            b_bucket = "greatest(_own, _other)"
        tiled_df = salted_df.selectExpr(
            *df.columns, "_own", f"{a_bucket} AS _a_part", f"{b_bucket} AS _b_part"
        )
        return tiled_df.repartition(tasks, *tile_key) if tasks else tiled_df

    tile_key = (key, "_a_part", "_b_part")
    predicates = [f"a.{column} = b.{column}" for column in tile_key] + [
        f"({condition})"
    ]
    if left is right:
        left_tiled = right_tiled = assign_tiles(left, "a", "a")
        # Both sides of a tile contain both its buckets, so pair rows of the same bucket only in the diagonal tile.
        predicates.append("(a._own != b._own OR a._a_part = a._b_part)")
    else:
        left_tiled = assign_tiles(left, "a", "b")
        right_tiled = assign_tiles(right, "b", "a")
    # Force a sort-merge join: Spark cannot estimate the tiled row count, so it must not choose a broadcast.
    return left_tiled.alias("a").join(
        right_tiled.alias("b").hint("merge"), expr(" AND ".join(predicates))
    )
