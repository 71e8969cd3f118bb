"""Write-time constraint checks. Row-level checks add a reason to the row's violations array, `motivos`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from civiclake.operators.joins import is_key_non_null, union_all, with_exists_flag
from civiclake.scratch import spill


class ConstraintViolation(Exception):
    """Raised when rows violate a constraint and quarantining them is not allowed."""


def flag_violations(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Add the reason for each matching {reason: SQL condition} to `motivos`, keeping it sorted and deduplicated."""
    new_reasons = ", ".join(
        f"if({condition}, '{reason}', '')" for reason, condition in conditions.items()
    )
    existing_reasons = "motivos" if "motivos" in df.columns else "array()"
    all_reasons = f"sort_array(array_remove(array_union({existing_reasons}, array({new_reasons})), ''))"
    has_violation = " OR ".join(f"({condition})" for condition in conditions.values())
    return df.withColumn(
        "motivos", expr(f"if({has_violation}, {all_reasons}, {existing_reasons})")
    )


def flag_orphans(
    df: DataFrame, parent_keys: DataFrame, reason: str, required: bool = False
) -> DataFrame:
    """Flag rows whose foreign key is not in the distinct `parent_keys`. Null keys pass unless `required` is set."""
    should_check = (
        "true"
        if required
        else " AND ".join(f"{column} IS NOT NULL" for column in parent_keys.columns)
    )
    return flag_violations(
        with_exists_flag(df, parent_keys, "_known"),
        {reason: f"{should_check} AND NOT _known"},
    ).drop("_known")


def flag_bad_keys(df: DataFrame, bad_keys: DataFrame, reason: str) -> DataFrame:
    """Flag rows whose key is in the distinct `bad_keys`."""
    return flag_violations(
        with_exists_flag(df, bad_keys, "_listed"), {reason: "_listed"}
    ).drop("_listed")


def find_orphan_keys(df: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return the distinct non-null keys of `df` that are missing from `parent_keys`, as a scratch table.

    The result is usually small enough to broadcast even when the parent is not, which avoids shuffling a large fact.
    """
    key = parent_keys.columns
    # Avoid an anti-join: Spark would push it below the aggregate and shuffle every row.
    flagged_keys = with_exists_flag(
        df.filter(is_key_non_null(key)).select(*key).distinct(), parent_keys, "_known"
    )
    return spill(flagged_keys.filter("NOT _known").drop("_known"))[0]


def with_parent_exists_flag(
    df: DataFrame,
    parent_keys: DataFrame,
    flag_col: str,
    source_df: DataFrame | None = None,
) -> DataFrame:
    """Like `with_exists_flag`, for a large parent: join only to the orphan keys of `source_df` (by default `df`)."""
    orphan_keys = find_orphan_keys(source_df or df, parent_keys.hint("merge"))
    return with_exists_flag(df, orphan_keys, flag_col).withColumn(
        flag_col, is_key_non_null(orphan_keys.columns) & ~col(flag_col)
    )


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], *aggregates: str
) -> DataFrame:
    """Return duplicate keys with their row count in `linhas`. As in SQL, keys containing a null are not duplicates."""
    key_counts = (
        df.filter(is_key_non_null(key))
        .groupBy(*key)
        .agg(*map(expr, ["count(*) AS linhas", *aggregates]))
    )
    return key_counts.filter("linhas > 1")


def require_unique(
    df: DataFrame, keys: Sequence[Sequence[str]], table_name: str
) -> None:
    """Raise `ConstraintViolation`, naming `table_name`, if `df` has duplicates on any of `keys`."""
    violation = union_all(
        find_duplicate_keys(df, key).selectExpr(f"'{', '.join(key)}' AS key")
        for key in keys
    ).first()
    if violation:
        raise ConstraintViolation(f"{table_name} is not unique on ({violation.key})")
