"""Aggregate child rows into array columns on their parent rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    left,
    lit,
    shiftright,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import IntegralType, StructField

from civiclake.operators.joins import null_safe_join, union_all
from civiclake.operators.ordered import add_row_numbers
from civiclake.scratch import spill

# A parent with more children than this is a hot key, and its children are sorted in chunks.
HOT_CHILDREN = 100_000
# Children are chunked by their first column: integers drop this many low bits, strings keep a prefix of this length.
CHUNK_BITS, CHUNK_LETTERS = 20, 4


def nest_children(
    parent_df: DataFrame,
    key: str,
    child_dfs: Mapping[str, DataFrame],
    sort_only_cols: Sequence[str] = (),
) -> DataFrame:
    """Add one array column per child table, sorted by the child's columns. Childless parents get an empty array.

    `sort_only_cols` affect the order but are dropped from the output. Arrays are aggregated before the join, so child
    tables cause no fan-out, and orphan rows are never collected. All arrays are built in one shuffle, except for
    detected hot keys: their children are sorted in parallel chunks, which a single task then concatenates. Each array
    must still fit in one row; use `paginate_children` if it might not.
    """
    union_df = union_all(
        df.select(key, _child_struct(df, key).alias(name))
        for name, df in child_dfs.items()
    )
    hot_keys_df, num_hot_keys = spill(
        union_df.groupBy(key).count().filter(col("count") > HOT_CHILDREN).dropna()
    )
    cold_keys_df = (
        parent_df.select(key).join(hot_keys_df, key, "left_anti")
        if num_hot_keys
        else parent_df.select(key)
    )
    arrays_df = (
        union_df.join(cold_keys_df, key, "left_semi")
        .groupBy(key)
        .agg(*(_listed(name, sort_only_cols) for name in child_dfs))
    )
    if num_hot_keys:
        hot_parents_df = hot_keys_df.join(parent_df, key, "left_semi")
        chunk_dfs = []
        for name, child_df in child_dfs.items():
            chunks_df = sorted_chunks(
                child_df.join(hot_parents_df, key, "left_semi"), key, sort_only_cols
            )
            chunk_dfs.append(
                chunks_df.select(key, _child_struct(chunks_df, key).alias(name))
            )
        flattened_cols = (
            flatten(_listed(name)["elements"]).alias(name) for name in child_dfs
        )
        arrays_df = arrays_df.union(
            union_all(chunk_dfs).groupBy(key).agg(*flattened_cols)
        )
    return parent_df.join(arrays_df, key, "left").withColumns(
        {name: coalesce(name, array()) for name in child_dfs}
    )


def sorted_chunks(
    child_df: DataFrame, key: str, sort_only_cols: Sequence[str] = ()
) -> DataFrame:
    """Group each key's children into sorted `elements` arrays. Concatenating them by `chunk` gives the full order."""
    # Grouping by a struct keeps Spark from reusing a partitioning by the key alone.
    group_key = struct(key, _chunk_key(child_df.drop(key).schema[0]).alias("chunk"))
    keyed_df = child_df.select(
        group_key.alias("place"), _child_struct(child_df, key).alias("elements")
    )
    return (
        keyed_df.groupBy("place")
        .agg(_listed("elements", sort_only_cols))
        .select("place.*", "elements")
    )


def _child_struct(child_df: DataFrame, key: str) -> Column:
    return struct(*(column for column in child_df.columns if column != key))


def _listed(name: str, sort_only_cols: Sequence[str] = ()) -> Column:
    elements = sort_array(collect_list(name))
    return (
        transform(elements, lambda x: x.dropFields(*sort_only_cols))
        if sort_only_cols
        else elements
    ).alias(name)


def _chunk_key(field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        return shiftright(col(field.name).cast("bigint"), CHUNK_BITS)
    return (
        left(field.name, lit(CHUNK_LETTERS))
        if field.dataType.typeName() == "string"
        else col(field.name)
    )


def paginate_children(
    child_df: DataFrame,
    key: str,
    output_col: str,
    page_size: int,
    parent_df: DataFrame | None = None,
) -> DataFrame:
    """Split each key's sorted children into arrays of at most `page_size`, numbered `pagina` (from 1) of `paginas`.

    No task or row ever holds more than one page of a parent, however many children it has. If `parent_df` is
    given, only the children of those parents are included.
    """
    value_cols = [column for column in child_df.columns if column != key]
    numbered_df = add_row_numbers(child_df, [key, *value_cols], "_number")
    totals_df = numbered_df.groupBy(key).agg(
        F.min("_number").alias("_first"), count("*").alias("_count")
    )
    # Force sort-merge joins: the narrow keys and totals look small, but a broadcast would put every parent in every task.
    if parent_df is not None:
        totals_df = totals_df.join(parent_df.hint("merge"), key, "left_semi")
    joined_df = null_safe_join(numbered_df, totals_df.hint("merge"), [key])
    grouped_by_page = joined_df.groupBy(
        key,
        expr(f"(_number - _first) div {page_size} + 1 AS pagina"),
        expr(f"(_count - 1) div {page_size} + 1 AS paginas"),
    )
    return grouped_by_page.agg(
        sort_array(collect_list(struct(*value_cols))).alias(output_col)
    )
