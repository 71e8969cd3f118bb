"""Operators for merging a batch into an existing table. They return their results without writing to the table."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    when,
)

from civiclake.functions.dates import timestamp_ntz_literal
from civiclake.operators.graph import with_component
from civiclake.operators.joins import null_safe_join, union_all, with_group_aggregates
from civiclake.operators.kernels import replay_inserts
from civiclake.operators.ordered import add_row_numbers
from civiclake.scratch import materialize, spill

INSERTED = "inserido"
UPDATED = "atualizado"
KEPT = "mantido"
IGNORED = "ignorado"

# Number of conflicting key values one task holds in memory while replaying inserts.
KEYS_PER_TASK = 1_000_000


def upsert(
    target: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    recency: Sequence[str] = (),
    update_on_tie: bool = False,
    delivered: str | None = None,
    on_insert: Mapping[str, str] | None = None,
    action_col: str = "acao",
) -> DataFrame:
    """Upsert `batch_df` into `target` and append a column with each row's merge action.

    Both inputs must be unique on `key`, which is compared null-safely. A batch row overwrites every column it has,
    even with null; the target's other columns are preserved.

    - `recency`: columns on which a batch row must be newer than the target row (or equal, if `update_on_tie`) to apply.
    - `delivered`: a batch array column listing, per row, the only columns to overwrite.
    - `on_insert`: SQL defaults, for inserted rows, of columns missing from the batch.
    - `action_col`: the name of the merge action column.
    """
    old_df = target.selectExpr("struct(*) AS _old")
    new_df = batch_df.selectExpr("struct(*) AS _new")
    join_condition = " AND ".join(f"_old.{column} <=> _new.{column}" for column in key)
    recency_template = (
        "struct(" + ", ".join("{0}." + column for column in recency) + ")"
    )
    is_newer = (
        f"{recency_template.format('_new')} {'>=' if update_on_tie else '>'} {recency_template.format('_old')}"
        if recency
        else "true"
    )
    action_expr = (
        f"CASE WHEN _new IS NULL THEN '{KEPT}' WHEN _old IS NULL THEN '{INSERTED}' "
        f"WHEN {is_newer} THEN '{UPDATED}' ELSE '{IGNORED}' END"
    )
    batch_columns = set(batch_df.columns)

    def build_merge_expr(column: str) -> str:
        if column not in batch_columns:
            return f"if(_old IS NULL, {(on_insert or {}).get(column, 'NULL')}, _old.{column})"
        should_overwrite = f"{action_col} IN ('{INSERTED}', '{UPDATED}')"
        if delivered and column not in key:
            should_overwrite += f" AND array_contains(_new.{delivered}, '{column}')"
        return f"if({should_overwrite}, _new.{column}, _old.{column})"

    joined_df = old_df.join(new_df, expr(join_condition), "full").withColumn(
        action_col, expr(action_expr)
    )
    return joined_df.selectExpr(
        *(f"{build_merge_expr(column)} AS {column}" for column in target.columns),
        action_col,
    )


def with_audit_timestamps(merged_df: DataFrame, now: datetime | str) -> DataFrame:
    """Set `created_at` on inserted rows and `updated_at` on all upserted rows, even if their values are unchanged."""
    action = col("acao")
    return merged_df.withColumns(
        {
            "created_at": when(
                action == INSERTED, timestamp_ntz_literal(now)
            ).otherwise(col("created_at")),
            "updated_at": when(
                action.isin(INSERTED, UPDATED), timestamp_ntz_literal(now)
            ).otherwise(col("updated_at")),
        }
    )


def next_id(stored: DataFrame | None, id_col: str) -> int:
    """Return the maximum stored id plus one, or 1 for an empty or missing table."""
    return 1 if stored is None else (stored.agg(F.max(id_col)).first()[0] or 0) + 1


def add_surrogate_ids(df: DataFrame, id_col: str, start: int) -> DataFrame:
    """Add a unique id of at least `start` without a shuffle. Like a database sequence, it may leave gaps."""
    return df.withColumn(id_col, monotonically_increasing_id() + start)


def assign_surrogate_keys(
    batch_df: DataFrame,
    stored: DataFrame | None,
    key: Sequence[str],
    order_by: str,
    id_col: str,
    start: int = 1,
) -> DataFrame:
    """Assign surrogate ids to the batch's natural keys (compared null-safely) that are not yet in `stored`.

    New keys are numbered consecutively in order of their minimum `order_by`, from `start` or the maximum stored id
    plus one, whichever is greater.
    """
    all_keys = batch_df.selectExpr(*key, f"{order_by} AS _arrival", "false AS _stored")
    if stored is not None:
        all_keys = union_all([all_keys, stored.selectExpr(*key, "true AS _stored")])
    new_keys = (
        all_keys.groupBy(*key)
        .agg(expr("min(_arrival) AS _arrival"), expr("bool_or(_stored) AS _stored"))
        .where("NOT _stored")
    )
    return add_row_numbers(
        new_keys, ["_arrival", *key], id_col, max(start, next_id(stored, id_col))
    ).select(id_col, *key)


def insert_if_absent(
    batch_df: DataFrame,
    stored: DataFrame | None,
    unique_keys: Sequence[Sequence[str]],
    order_by: str,
    keys_per_task: int = KEYS_PER_TASK,
) -> DataFrame:
    """Return the batch rows that a sequential `INSERT ... ON CONFLICT DO NOTHING` would insert.

    `order_by` is a unique integer column, and each key is a sequence of SQL expressions. A key containing a null
    never conflicts, and a skipped row does not block later rows. Each iteration rejects rows that conflict with a row
    that is first on all its keys, which resolves simple duplicates and hot keys at once. What remains are conflict
    chains, where each outcome depends on the previous one; each chain is replayed in order, in parallel with the others.
    """
    pending_df = _explode_unique_keys(
        batch_df, unique_keys, f"bigint({order_by}) AS position"
    )
    rejected_dfs = []
    if stored is not None:
        rejected_dfs.append(
            pending_df.join(
                _explode_unique_keys(stored, unique_keys), "claim", "left_semi"
            ).select("position")
        )
        pending_df = pending_df.join(rejected_dfs[0], "position", "left_anti")

    should_replay = False
    while True:
        key_stats = pending_df.groupBy("claim").agg(
            F.min("position").alias("first"), F.count("*").alias("rivals")
        )
        duplicates_df, count = spill(
            null_safe_join(
                pending_df, key_stats.where("rivals > 1").drop("rivals"), ["claim"]
            )
        )
        if count == 0:
            break
        conflict_edges = duplicates_df.where("position != first").select(
            "position", "first"
        )
        rejected_df = conflict_edges.join(
            conflict_edges.selectExpr("position AS first"), "first", "left_anti"
        ).select("position")
        if should_replay:
            rejected_df = rejected_df.union(
                _resolve_conflicts(
                    duplicates_df, conflict_edges, tasks=count // keys_per_task + 1
                )
            )
        rejected_dfs.append(materialize(rejected_df))
        pending_df = duplicates_df.drop("first").join(
            rejected_dfs[-1], "position", "left_anti"
        )
        should_replay = True

    if not rejected_dfs:
        return batch_df
    return batch_df.join(
        union_all(rejected_dfs).toDF(order_by), order_by, "left_anti"
    ).select(*batch_df.columns)


def _explode_unique_keys(
    df: DataFrame, unique_keys: Sequence[Sequence[str]], *passthrough_exprs: str
) -> DataFrame:
    """Explode to one row per fully non-null unique key, with the key's index and values as JSON in `claim`."""
    key_exprs = [
        f"if({' AND '.join(f'{part} IS NOT NULL' for part in key)}, "
        f"to_json(array('{key_index}', {', '.join(f'string({part})' for part in key)})), NULL)"
        for key_index, key in enumerate(unique_keys)
    ]
    return df.selectExpr(
        *passthrough_exprs, f"explode(array({', '.join(key_exprs)})) AS claim"
    ).where("claim IS NOT NULL")


def _resolve_conflicts(
    duplicates_df: DataFrame, conflict_edges: DataFrame, tasks: int
) -> DataFrame:
    """Return the rejected positions in each conflict group. A group spanning partitions resolves one range per call."""
    row_keys_df = duplicates_df.groupBy("position").agg(
        collect_list("claim").alias("claims")
    )
    labelled_df = with_component(row_keys_df, "position", conflict_edges)
    return (
        with_group_aggregates(
            labelled_df, ["component"], F.min("position").alias("group_start")
        )
        .repartitionByRange(tasks, "group_start", "position")
        .sortWithinPartitions("group_start", "position")
        .mapInPandas(replay_inserts, "position long")
    )
