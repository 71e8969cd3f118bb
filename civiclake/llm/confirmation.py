"""Confirm candidate near duplicates on their full shingle sets, moving each text as rarely as possible.

Overlapping clusters of candidates form a *neighbourhood*, and nearly always one task can compare all of it. A larger
one is cut into blocks that each get a copy of its most central member, the *hub*. Members that reach the hub are
connected already, so a crowd of near copies costs linear work. The others are *loose*. Those of them that have enough
shingles in common with anyone are then compared with everything in their own clusters, so no link is lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from civiclake.llm.chosen_path import label_components, cluster_within_groups
from civiclake.llm.documents import (
    DOC_KEY,
    join_on_doc_key,
    text_bytes,
    slice_text_batches,
)
from civiclake.llm.shingles import iter_shingle_sets, jaccard_adjacency_matrix
from civiclake.operators.graph import connected_components
from civiclake.operators.joins import (
    null_safe_join,
    union_all,
    with_group_aggregates,
    with_exists_flag,
)
from civiclake.scratch import spill, spill_with_metrics

# A block holds fewer documents if they have more shingles than this on average.
_SHINGLES_PER_DOCUMENT = 750


@dataclass(frozen=True)
class SimilarityVerifier:
    """What links two texts, and the steps that work on full sets inside tasks."""

    threshold: Fraction
    shingle_words: int

    def connect(self, tile: pa.RecordBatch) -> np.ndarray:
        return label_components(
            jaccard_adjacency_matrix(tile["text"], self.shingle_words, self.threshold)
        )

    def count_holders(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Each `shingle` of a slice of members, with its number of `holders` there and one `member` among them."""
        for batch in slice_text_batches(batches):
            sets = list(iter_shingle_sets(batch["text"], self.shingle_words))
            shingles, first, holders = np.unique(
                np.concatenate(sets), return_index=True, return_counts=True
            )
            members = np.repeat(batch["member"].to_numpy(), list(map(len, sets)))[first]
            yield pa.record_batch(
                {
                    "shingle": shingles.view(np.int64),
                    "holders": holders,
                    "member": members,
                }
            )


def find_verified_components(
    clusters: DataFrame,
    sets: DataFrame,
    documents: DataFrame,
    similarity: SimilarityVerifier,
    block_size: int,
) -> DataFrame:
    """(`member`, `component`) for the linked members. A component is named after one of them, which may be left out."""
    clusters, count = spill(clusters)
    described = _assign_neighbourhoods(clusters, count, sets, block_size)
    texts = join_on_doc_key(
        documents.select("doc_id", "text"), described, "inner"
    ).withColumn("text", text_bytes())
    members, measures = spill_with_metrics(
        texts.dropDuplicates(["member"]), blocks="coalesce(max(blocks), 0)"
    )

    with_hub = when(col("member") == col("hub"), _block_indices("blocks")).otherwise(
        _own("blocks")
    )
    links, _ = spill(
        _links(_replicate_to_tiles(members, "hub", with_hub, lit([0])), similarity)
    )
    if measures["blocks"] > 1:
        large = members.filter("blocks > 1")
        unreached = large.join(
            links.toDF("member", "hub"), ["member", "hub"], "left_anti"
        ).filter("member != hub")
        loose, n_loose = spill(unreached.select("member"))
        if n_loose > block_size:
            loose, n_loose = spill(
                loose.join(_prune_unmatchable(large, similarity), "member")
            )
        if n_loose:
            further = _links(
                _build_unlinked_tiles(large, loose, clusters, block_size), similarity
            )
            links = connected_components(links.union(further))
    return links.toDF("member", "component")


def _assign_neighbourhoods(
    clusters: DataFrame, count: int, sets: DataFrame, block_size: int
) -> DataFrame:
    """Each candidate with its `share` of a block, and the `hub` and number of `blocks` of its neighbourhood.

    The hub is the member with the most company in the trees: the nearer a set is to a crowd's centre, the more often
    it branches with the crowd.
    """
    edges = clusters.filter("member != root").select("member", "root").distinct()
    components = connected_components(edges, count=count)
    known = union_all(
        [
            components.toDF("member", "component"),
            clusters,
            sets.select("member", *DOC_KEY, "n_shingles"),
        ]
    )
    share = least(
        greatest(col("n_shingles") / _SHINGLES_PER_DOCUMENT, lit(1)) / block_size,
        lit(1),
    )
    members = (
        known.groupBy("member")
        .agg(
            F.sum("size").alias("company"),
            *(F.max(name).alias(name) for name in ("component", *DOC_KEY, "n_shingles"))
        )
        .filter("component IS NOT NULL")
        # As decimals, shares add up alike in every attempt of a task, whatever the order of the rows.
        .withColumn("share", share.cast("decimal(12, 9)"))
    )
    totals = expr("max(struct(company, member)).member AS hub"), expr(
        "int(ceil(sum(share))) AS blocks"
    )
    return with_group_aggregates(members, ["component"], *totals).drop(
        "company", "component"
    )


def _prune_unmatchable(members: DataFrame, similarity: SimilarityVerifier) -> DataFrame:
    """The members that are not ruled out by the shingles which nobody else has, as pages of one template are."""
    texts = members.select("member", "text")
    counts = texts.mapInArrow(
        similarity.count_holders, "shingle bigint, holders bigint, member bigint"
    )
    alone = counts.groupBy("shingle").agg(
        F.sum("holders").alias("holders"), F.min("member").alias("member")
    )
    private = (
        alone.filter("holders = 1").groupBy("member").agg(F.count("*").alias("private"))
    )
    measured = (
        members.select("member", "hub", "n_shingles")
        .join(private, "member", "left")
        .fillna(0)
    )
    bounded = with_group_aggregates(measured, ["hub"], F.min("private").alias("fewest"))
    best_overlap = col("n_shingles") - col("private")
    least_union = col("n_shingles") + col("fewest")
    threshold = similarity.threshold
    return bounded.filter(
        best_overlap * threshold.denominator >= least_union * threshold.numerator
    ).select("member")


def _build_unlinked_tiles(
    members: DataFrame, loose: DataFrame, clusters: DataFrame, block_size: int
) -> DataFrame:
    """Tiles in which each loose member meets its clusters. The large ones of a neighbourhood overlap, and go as one."""
    small_or_null = when(col("size") <= block_size, col("cluster")).alias("cluster")
    listed = (
        clusters.groupBy("member")
        .agg(collect_set(struct(small_or_null)).alias("clusters"))
        .hint("merge")
    )
    flagged = with_exists_flag(
        members.select("member", "hub", "share"), loose, "loose"
    ).join(listed, "member")
    scoped = flagged.select("*", inline("clusters")).select(
        coalesce("cluster", "hub").alias("scope"), "member", "share", "loose"
    )
    sizes = scoped.groupBy("scope").agg(
        expr("int(ceil(sum(share))) AS blocks"),
        expr("int(ceil(sum(if(loose, share, 0)))) AS loose_blocks"),
    )
    involved = null_safe_join(
        scoped, sizes.filter("loose_blocks > 0").hint("merge"), ["scope"]
    )
    # Near copies compress so well that their stored size would pass a whole crowd's texts as fit to broadcast.
    placed = spill(involved)[0].join(
        members.select("member", "hub", "text").hint("merge"), "member"
    )
    everyone = _replicate_to_tiles(
        placed, "scope", _own("blocks"), _block_indices("loose_blocks")
    )
    return everyone.union(
        _replicate_to_tiles(
            placed.filter("loose AND blocks > 1"),
            "scope",
            _block_indices("blocks"),
            _own("loose_blocks"),
        )
    )


def _own(blocks: str) -> Column:
    return array(pmod(F.hash("member", lit(blocks)), blocks))


def _block_indices(blocks: str) -> Column:
    return sequence(lit(0), col(blocks) - 1)


def _replicate_to_tiles(
    members: DataFrame, scope: str, across: Column, down: Column
) -> DataFrame:
    spread = members.withColumn("across", explode(across)).withColumn(
        "down", explode(down)
    )
    return spread.select(
        xxhash64(scope, "across", "down").alias("group"), "member", "hub", "text"
    )


def _links(tiles: DataFrame, similarity: SimilarityVerifier) -> DataFrame:
    linked = cluster_within_groups(tiles, "text", similarity.connect, "member != hub")
    return linked.filter("member != root").select("member", "root")
