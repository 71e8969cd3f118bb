"""Connected components and resolution of successor chains of any length."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from civiclake.operators.joins import lookup, with_group_aggregates
from civiclake.operators.kernels import label_arcs
from civiclake.scratch import materialize, spill

MAX_ARCS_IN_MEMORY = 2_000_000


def connected_components(
    edges: DataFrame, max_arcs: int = MAX_ARCS_IN_MEMORY, count: int | None = None
) -> DataFrame:
    """Return (`node`, `component`) for a two-column edge list, labelling each component with one of its nodes.

    Each iteration contracts every task-local component to one root, then links the roots that different tasks assigned
    to the same node. Roots are chosen by a new random rank each time, so the graph shrinks by a constant factor per
    iteration and even a long chain needs only O(log n) iterations. The first iteration is always distributed; once the
    edges between roots amount to at most `max_arcs` arcs, a single task labels them. Any partitioning of the arcs is
    correct, so a high-degree node can be split across several tasks.

    If `edges` is already materialized, pass its `count`, or an upper bound, to avoid materializing it again.
    """
    node_type = edges.schema[0].dataType.simpleString()
    levels = []
    if count is None:
        edges, count = spill(edges.toDF("a", "b"))
    while count or not levels:
        arcs = edges.toDF("a", "b").selectExpr("stack(2, a, b, b, a) AS (node, other)")
        label_fn = partial(label_arcs, seed=len(levels), max_arcs=max_arcs)
        schema = f"node {node_type}, root {node_type}"
        if levels and 2 * count <= max_arcs:
            levels.append(
                spill(
                    arcs.coalesce(1)
                    .mapInPandas(label_fn, schema)
                    .toDF("node", "component")
                )[0]
            )
            break
        roots = materialize(
            arcs.hint("rebalance", "node")
            .sortWithinPartitions("node")
            .mapInPandas(label_fn, schema)
        )
        min_root = F.min("root").alias("component")
        levels.append(roots.groupBy("node").agg(min_root))
        conflicting_roots = with_group_aggregates(roots, ["node"], min_root).where(
            "root != component"
        )
        edges, count = spill(conflicting_roots.select("root", "component").distinct())

    labels = levels.pop()
    for finer_labels in reversed(levels):
        joined_df = lookup(
            finer_labels, labels.toDF("component", "coarser"), ["component"]
        )
        labels = materialize(
            joined_df.selectExpr("node", "coalesce(coarser, component) AS component")
        )
    return labels


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the connected `component` of each row's `node_col`. An isolated node is its own component."""
    labelled_df = lookup(
        df, connected_components(edges).withColumnRenamed("node", node_col), [node_col]
    )
    return labelled_df.withColumn("component", coalesce("component", node_col))


def build_shared_key_edges(node_keys: DataFrame, node_col: str) -> DataFrame:
    """Connect nodes that match on all other columns, using a star topology: one edge per node, not per pair."""
    key_columns = [column for column in node_keys.columns if column != node_col]
    hubs_df = with_group_aggregates(
        node_keys, key_columns, F.min(node_col).alias("_hub")
    )
    return hubs_df.where(f"{node_col} != _hub").select(node_col, "_hub")


def resolve_chain_ends(
    df: DataFrame, node_col: str, successor_col: str, output_col: str
) -> DataFrame:
    """Return the terminal node of each (unique) node's successor chain, or null if the chain leads to a cycle.

    A chain ends where `successor_col` is null or matches no row. With one successor per node, each connected component
    has either exactly one terminal node or a cycle.
    """
    nodes = df.select(node_col, successor_col)
    targets = df.select(col(node_col).alias(successor_col))
    labelled_df = with_component(
        nodes, node_col, nodes.join(targets, successor_col, "left_semi")
    )
    terminal_nodes = labelled_df.join(targets, successor_col, "left_anti").select(
        "component", col(node_col).alias(output_col)
    )
    return lookup(labelled_df, terminal_nodes, ["component"]).select(
        node_col, output_col
    )
