"""Point-in-time joins, validity periods and mixed annual and monthly series.

Periods are half-open: the start is inclusive and the end is exclusive. A null start or end is unbounded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from civiclake.operators.joins import null_safe_join, lookup
from civiclake.operators.latest import latest_per_key, top_per_key
from civiclake.scratch import spill


def valid_on_condition(
    date_col: str, start_col: str, end_col: str, inclusive_end: bool = False
) -> str:
    """Build the SQL predicate that `date_col` falls within a period. A null date never matches."""
    end_operator = "<=" if inclusive_end else "<"
    return (
        f"({date_col} IS NOT NULL AND ({start_col} IS NULL OR {start_col} <= {date_col}) "
        f"AND ({end_col} IS NULL OR {date_col} {end_operator} {end_col}))"
    )


def join_as_of(
    df: DataFrame,
    series_df: DataFrame,
    key: Sequence[str],
    as_of_col: str,
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add `columns` from the key's latest `series_df` row dated at or before each row's `as_of_col`.

    The first `order_by` expression is the date or year of a series row and the others break ties. The series is
    converted to non-overlapping periods first, so each row matches at most one and the join cannot fan out.
    """
    valid_from, *tie_breaks = order_by
    valid_to = (
        f"lead({valid_from}) OVER (PARTITION BY {', '.join(key)} ORDER BY {valid_from})"
    )
    periods_df = latest_per_key(
        series_df.filter(f"{valid_from} IS NOT NULL"),
        [*key, valid_from],
        tie_breaks or [valid_from],
    )
    periods_df = periods_df.selectExpr(
        *key, *columns, f"{valid_from} AS _since", f"{valid_to} AS _until"
    )
    return lookup(
        df, periods_df, key, valid_on_condition(as_of_col, "_since", "_until")
    ).drop("_since", "_until")


def join_valid_version(
    df: DataFrame,
    versions_df: DataFrame,
    key: Sequence[str],
    date_col: str,
    period_cols: tuple[str, str],
    tie_break: str,
    inclusive_end: bool = False,
) -> DataFrame:
    """Left join each row to the version of its key that is valid on `date_col`.

    If versions overlap, the one with the latest start is used, then the first by the SQL ordering `tie_break`.
    Versions are resolved once per distinct key and date, so the input rows are never duplicated or ranked. They
    are not shuffled either, as long as the resolved versions are small enough to broadcast.
    """
    start_col, end_col = period_cols
    key_dates_df = df.select(*key, date_col).dropna().distinct()
    valid_df = null_safe_join(
        key_dates_df,
        versions_df,
        key,
        condition=valid_on_condition(date_col, start_col, end_col, inclusive_end),
    )
    resolved_df = top_per_key(
        valid_df,
        [*key, date_col],
        f"{start_col} DESC NULLS LAST, {tie_break}",
        1,
        "_choice",
    )
    resolved_df, _ = spill(resolved_df.drop("_choice", start_col, end_col))
    return lookup(df, resolved_df, [*key, date_col])


def build_history(
    snapshots_df: DataFrame,
    key: Sequence[str],
    date_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history of `tracked_cols` from snapshots, which must be unique per key and day.

    Returns `versao` (from 1), the tracked values, `inicio`, `fim` (null while current) and the number of
    `snapshots` in each period. A key has at most one row per day, so one window partition per key is safe.
    """
    partition_clause = f"PARTITION BY {', '.join(key)}"
    window = f"OVER ({partition_clause} ORDER BY {date_col})"
    tracked_struct = f"struct({', '.join(tracked_cols)})"
    changes_df = snapshots_df.selectExpr(
        *key,
        date_col,
        *tracked_cols,
        f"NOT ({tracked_struct} <=> lag({tracked_struct}) {window}) AS _changed",
        f"row_number() {window} AS _number",
        f"count(*) OVER ({partition_clause}) AS _count",
    ).filter("_changed")
    return changes_df.selectExpr(
        *key,
        f"row_number() {window} AS versao",
        *tracked_cols,
        f"{date_col} AS inicio",
        f"lead({date_col}) {window} AS fim",
        f"coalesce(lead(_number) {window}, _count + 1) - _number AS snapshots",
    )


def annualize(
    reports_df: DataFrame,
    key: Sequence[str],
    flow_cols: Sequence[str],
    stock_cols: Sequence[str] = (),
    month_col: str = "mes",
) -> DataFrame:
    """Aggregate a mix of annual reports (null `month_col`) and monthly reports to one row per key.

    Annual reports take precedence over monthly ones, even where their values are null. Otherwise `flow_cols` are
    summed over the months and `stock_cols` take the latest non-null value. `anual` flags whether annual reports
    were used and `meses` counts the monthly reports.
    """
    has_annual = f"bool_or({month_col} IS NULL)"
    monthly_aggs = {flow: f"sum({flow})" for flow in flow_cols} | {
        stock: f"max_by({stock}, {month_col}) FILTER (WHERE {stock} IS NOT NULL)"
        for stock in stock_cols
    }
    measures = [
        expr(
            f"if({has_annual}, sum({name}) FILTER (WHERE {month_col} IS NULL), {monthly_agg}) AS {name}"
        )
        for name, monthly_agg in monthly_aggs.items()
    ]
    return reports_df.groupBy(*key).agg(
        *measures, expr(f"{has_annual} AS anual"), count(month_col).alias("meses")
    )
