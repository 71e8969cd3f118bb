"""Chosen Path set similarity search, based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity
join" (2018).

Each tree node samples a few MinHash tokens and partitions its members into child nodes by their values, so similar
sets tend to land in the same child. Small nodes are compared by brute force. Large nodes are split again, in two
independent ways, to limit the recall lost at each level. Independent trees are added until the target recall is met.

Nodes too large for a single task are split with Spark. The subtree under each remaining node is built inside a task.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from civiclake.llm.arrays import binary_buffers, is_run_start
from civiclake.llm.documents import SLICE_BYTES, rebatch_by_group
from civiclake.llm.shingles import SKETCH_TOKENS, TOKEN_TYPE
from civiclake.operators.joins import null_safe_join, union_all
from civiclake.scratch import spill_with_metrics

LEVELS, TOKENS_PER_BRANCH, BRANCHES = 4, 3, 2


class ForestConfig(NamedTuple):
    trees: int
    # Minimum number of matching sketch tokens for a pair of sets to be compared in full.
    min_tokens: int


def plan_forest(threshold: float, recall: float) -> ForestConfig:
    """Return the cheapest config that finds a pair at `threshold` with probability `recall`, even at maximum depth.

    All trees sample from the same sketch, so the miss probability is averaged over the pair's number of matching
    tokens. A quarter of the false negative budget is allocated to the `min_tokens` sketch filter.
    """
    match_pmf = [
        math.comb(SKETCH_TOKENS, n_matches)
        * threshold**n_matches
        * (1 - threshold) ** (SKETCH_TOKENS - n_matches)
        for n_matches in range(SKETCH_TOKENS + 1)
    ]
    min_tokens = sum(cdf <= (1 - recall) / 4 for cdf in accumulate(match_pmf))
    p_collision = (np.arange(SKETCH_TOKENS + 1) / SKETCH_TOKENS) ** TOKENS_PER_BRANCH
    p_survival = 1.0
    for _ in range(LEVELS - 1):
        p_survival = 1 - (1 - p_collision * p_survival) ** BRANCHES
    p_tree_miss = 1 - p_collision * p_survival
    p_tree_miss[:min_tokens] = 1
    return ForestConfig(
        next(
            n_trees
            for n_trees in count(1)
            if p_tree_miss**n_trees @ match_pmf <= 1 - recall
        ),
        min_tokens,
    )


def candidate_clusters(
    sets: DataFrame, forest: ForestConfig, leaf_size: int, max_node_size: int
) -> DataFrame:
    """Return the clusters of `sets` (`member`, `sketch`) found by any tree, in the schema of `cluster_within_groups`.

    Nodes with up to `max_node_size` members are processed in a single task. A node that still exceeds the leaf size at
    the last level is unlikely to be split by more tokens, so all its members form one cluster.
    """
    sketches = sets.select("member", "sketch")
    frontier = sketches.withColumn("node", lit(0))
    n_branches = forest.trees
    task_nodes = []
    for remaining_levels in reversed(range(LEVELS)):
        children, metrics = spill_with_metrics(
            _branch_nodes(frontier, n_branches), largest="coalesce(max(size), 0)"
        )
        task_nodes.append(
            children.filter(col("size") <= max_node_size).withColumn(
                "levels", lit(remaining_levels)
            )
        )
        oversized = children.filter(col("size") > max_node_size)
        if metrics["largest"] <= max_node_size:
            break
        frontier = oversized.join(sketches.hint("merge"), "member")
        n_branches = BRANCHES

    # Most trees produce the same leaves, so deduplicate them to compare each only once.
    nodes = (
        union_all(task_nodes)
        .groupBy("node", "levels")
        .agg(sort_array(collect_list("member")).alias("members"))
    )
    group_expr = (
        f"xxhash64(members, levels, if(size(members) > {leaf_size}, node, 0)) AS group"
    )
    members = (
        nodes.selectExpr(group_expr, "levels", "members")
        .distinct()
        .withColumn("member", explode("members"))
    )
    # A member appears in many trees, so group by member first to join its sketch only once.
    nodes_by_member = members.groupBy("member").agg(
        collect_list(struct("group", "levels")).alias("nodes")
    )
    with_sketches = nodes_by_member.join(sketches.hint("merge"), "member").select(
        "member", "sketch", inline("nodes")
    )
    cluster_fn = partial(
        _cluster_subtree, min_tokens=forest.min_tokens, leaf_size=leaf_size
    )
    clusters = cluster_within_groups(with_sketches, "sketch", cluster_fn, "member")
    return clusters.filter("size > 1").unionByName(
        oversized.withColumnRenamed("node", "cluster")
    )


def _branch_nodes(nodes: DataFrame, n_branches: int) -> DataFrame:
    """Split every node and return the members of non-singleton children, with `size` and minimum member as `root`."""
    token_bytes = TOKEN_TYPE.itemsize
    token_exprs = ", ".join(
        f"substring(sketch, {token_bytes} * pmod(hash(node, branch, {i}), {SKETCH_TOKENS}) + 1, {token_bytes})"
        for i in range(TOKENS_PER_BRANCH)
    )
    children = nodes.withColumn(
        "branch", explode(lit(list(range(n_branches))))
    ).selectExpr(f"xxhash64(node, branch, {token_exprs}) AS node", "member")
    node_stats = (
        children.groupBy("node")
        .agg(F.count("*").alias("size"), F.min("member").alias("root"))
        .filter("size > 1")
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode, so it would broadcast the whole forest.
    return null_safe_join(children, node_stats.hint("merge"), ["node"])


def _cluster_subtree(
    node: pa.RecordBatch, min_tokens: int, leaf_size: int
) -> np.ndarray:
    """Build the subtree under a node and return, for each member, the index of the first member of its cluster."""
    sketches = (
        binary_buffers(node["sketch"])[0].view(TOKEN_TYPE).reshape(-1, SKETCH_TOKENS)
    )
    roots = np.arange(len(sketches))
    rng = np.random.default_rng(abs(node["group"][0].as_py()))

    def merge_clusters(members: np.ndarray) -> None:
        roots[np.isin(roots, roots[members], kind="table")] = roots[members].min()

    def build_subtree(members: np.ndarray, remaining_levels: int) -> None:
        if np.ptp(roots[members]) == 0:
            return
        tokens = sketches[members]
        if len(members) <= leaf_size:
            labels = label_components(
                (tokens[:, None] == tokens).sum(axis=2, dtype=np.int16) >= min_tokens
            )
            for label in np.flatnonzero(np.bincount(labels) > 1):
                merge_clusters(members[labels == label])
        elif remaining_levels == 0:
            merge_clusters(members)
        else:
            for sampled in rng.integers(
                SKETCH_TOKENS, size=(BRANCHES, TOKENS_PER_BRANCH)
            ):
                order = np.lexsort(tokens[:, sampled].T)
                for child in np.split(
                    members[order],
                    np.flatnonzero(is_run_start(*tokens[:, sampled][order].T))[1:],
                ):
                    build_subtree(child, remaining_levels - 1)

    build_subtree(roots.copy(), node["levels"][0].as_py())
    return roots


def cluster_within_groups(
    df: DataFrame,
    payload_col: str,
    cluster_fn: Callable[[pa.RecordBatch], np.ndarray],
    sort_expr: str,
) -> DataFrame:
    """Cluster the rows of each `group` and return every `member` with its `cluster`, `root` and cluster `size`.

    Each group must fit in a single task. `cluster_fn` receives a group's rows sorted by `sort_expr` and returns the
    index of each row's root. The byte size of `payload_col` determines how many groups are held in memory at once.
    """

    def cluster_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "group", payload_col, SLICE_BYTES):
            starts = np.flatnonzero(is_run_start(batch["group"].to_numpy()))
            sizes, members = np.diff(starts, append=len(batch)), batch["member"]
            roots = np.concatenate(
                [
                    start + cluster_fn(batch.slice(start, size))
                    for start, size in zip(starts, sizes)
                ]
            )
            columns = {
                "member": members,
                "root": members.take(roots),
                "size": np.bincount(roots)[roots],
            }
            yield pa.record_batch({"group": batch["group"], **columns})

    sorted_df = df.repartition("group").sortWithinPartitions("group", expr(sort_expr))
    clustered = sorted_df.mapInArrow(
        cluster_partition, "group bigint, member bigint, root bigint, size bigint"
    )
    return clustered.withColumn("cluster", xxhash64("group", "root")).drop("group")


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
