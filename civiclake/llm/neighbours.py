"""Approximate maximum inner product search over an inverted file (IVF) index with an adaptive dimension scan.

Vectors are rows of (`vec_id`, `embedding`). Rows with a null id are skipped, as are vectors that are null, all zero,
or contain a null or non-finite component. Shorter vectors are zero-padded. Other columns are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
)

from civiclake.llm.arrays import ragged_arange, list_array
from civiclake.llm.dimension_scan import (
    Rotated,
    compute_critical_ratios,
    exact_scores,
    select_top_k_candidates,
)
from civiclake.llm.documents import bounded_sample, with_kernel_columns
from civiclake.operators.joins import lookup
from civiclake.scratch import spill

_TRAINING_ROUNDS, _TRIAL_QUERIES = 10, 500
_PRODUCTS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class Quantizer:
    """The fitted parameters of an index. Their size depends only on the dimension and the number of lists."""

    rotation: np.ndarray
    block_ends: list[int]
    centroids: np.ndarray
    probes: int

    def matrix(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return _matrix(embeddings, len(self.rotation))

    def rotate(self, vectors: np.ndarray) -> Rotated:
        norms = np.hypot.reduce(vectors, axis=1, initial=np.finfo(float).tiny)
        directions = (vectors / norms[:, None] @ self.rotation).astype(np.float32)
        return Rotated(
            norms,
            [
                block.copy()
                for block in np.split(directions, self.block_ends[:-1], axis=1)
            ],
        )

    def ranked_lists(self, queries: np.ndarray) -> np.ndarray:
        """Return the list ids for each query, in descending order of inner product with the list's centroid."""
        return np.argsort(-queries @ self.centroids.T, axis=1, kind="stable").astype(
            np.int32
        )


@dataclass(frozen=True)
class VectorIndex:
    quantizer: Quantizer
    # Materialised rows of vec_id, embedding, list_id, norm and one column per block of rotated dimensions.
    entries: DataFrame
    list_sizes: dict[int, int]


def build_index(
    vectors: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    sample_rows: int = 20_000,
    block_dimensions: int = 16,
) -> VectorIndex:
    """Index every valid vector, fitting the centroids and the probe count on at most `sample_rows` of them.

    Half of the sample trains the centroids. A brute-force search of the other half estimates how many lists a query
    must probe to reach `recall` on its `k` nearest neighbours: few for clustered data, most for unstructured data, and
    all for a recall of 1. The number of lists grows with the square root of the row count, capped by the number of
    training vectors available to initialise the centroids.
    """
    valid_df = _filter_valid_vectors(vectors)
    row_count, dimension = valid_df.agg(
        count("*"), coalesce(F.max(size("embedding")), lit(1))
    ).first()
    sample = _matrix(
        bounded_sample(valid_df, "vec_id", sample_rows, row_count).toArrow()[
            "embedding"
        ],
        dimension,
    )
    quantizer = Quantizer(
        rotation=np.linalg.qr(
            np.random.default_rng(0).normal(size=(dimension, dimension))
        )[0],
        block_ends=[*range(block_dimensions, dimension, block_dimensions), dimension],
        centroids=_fit_k_means(sample[::2], math.isqrt(row_count) // 2 + 1),
        probes=0,
    )
    quantizer = replace(
        quantizer, probes=_estimate_probe_count(quantizer, sample[1::2], k, recall)
    )

    def encode_vectors(embeddings: pa.Array) -> list:
        matrix = quantizer.matrix(embeddings)
        norms, blocks = quantizer.rotate(matrix)
        return [
            _nearest_centroid(matrix, quantizer.centroids),
            norms,
            *map(_matrix_to_list_array, blocks),
        ]

    block_schema = ", ".join(
        f"{name} array<float>" for name in _block_columns(quantizer)
    )
    entries_df, _ = spill(
        with_kernel_columns(
            valid_df,
            f"list_id int, norm double, {block_schema}",
            lambda: encode_vectors,
            col("embedding"),
        )
    )
    return VectorIndex(quantizer, entries_df, _count_rows_per_list(entries_df))


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    significance: float = 0.002,
    first_probes: int = 4,
    tile_rows: int = 1024,
    exact: bool = False,
) -> DataFrame:
    """Return up to `k` nearest neighbours per query as `query_id`, 1-based `rank`, `vec_id` and the exact `score`.

    A first pass over the top `first_probes` lists gives each query a lower bound on its k-th score, which lets the scan
    of its remaining lists prune most candidates early. Each test prunes a candidate incorrectly with probability at
    most `significance`. Lists and their queries are partitioned into tiles of about `tile_rows` rows per side, so that
    neither a large list nor a frequently probed one causes task skew.

    With `exact`, the result equals a brute-force search: every list is probed, and a candidate is pruned only when its
    partial distance guarantees that it is too far away.

    A query never matches its own id, and ties go to the smaller id. Duplicate query ids use the minimum vector;
    duplicate indexed rows are separate candidates. The result is empty if the index or the queries are empty.
    """
    quantizer, critical_ratios = index.quantizer, compute_critical_ratios(
        index.quantizer.block_ends, significance
    )
    if exact:
        quantizer, critical_ratios = replace(
            quantizer, probes=len(quantizer.centroids)
        ), [1.0] * len(critical_ratios)

    def select_probe_lists(embeddings: pa.Array) -> list:
        batches = _split_into_batches(quantizer.matrix(embeddings), quantizer.centroids)
        return [
            _matrix_to_list_array(
                np.vstack(
                    [
                        quantizer.ranked_lists(batch)[:, : quantizer.probes].copy()
                        for batch in batches
                    ]
                )
            )
        ]

    def probe_lists(queries_df: DataFrame, list_ids: Column) -> DataFrame:
        probes_df = queries_df.select(
            "query_id", "embedding", "floor", explode(list_ids).alias("list_id")
        )
        return _scan_lists(index, probes_df, critical_ratios, k, tile_rows)

    distinct_queries_df = (
        _filter_valid_vectors(queries)
        .groupBy(col("vec_id").alias("query_id"))
        .agg(F.min("embedding").alias("embedding"))
    )
    routed_df, _ = spill(
        with_kernel_columns(
            distinct_queries_df,
            "lists array<int>",
            lambda: select_probe_lists,
            col("embedding"),
        )
    )
    no_lower_bound = lit(-math.inf)
    first_pass_lists = F.slice("lists", 1, first_probes)
    first_pass_df, _ = spill(
        _top_k_per_query(
            probe_lists(
                routed_df.withColumn("floor", no_lower_bound), first_pass_lists
            ),
            k,
        )
    )

    kth_scores_df = first_pass_df.filter(col("rank") == k).select(
        "query_id", col("score").alias("kth")
    )
    bounded_df = lookup(routed_df, kth_scores_df, ["query_id"]).withColumn(
        "floor", coalesce("kth", no_lower_bound)
    )
    # Queries with fewer than k results after the first pass fall back to probing every list.
    target_lists = when(isnull("kth"), _int_array_literal(index.list_sizes)).otherwise(
        col("lists")
    )
    return _top_k_per_query(
        first_pass_df.drop("rank").union(
            probe_lists(bounded_df, array_except(target_lists, first_pass_lists))
        ),
        k,
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep the rows that have an id and a non-zero embedding with no null or non-finite components.

    Spark orders NaN above infinity, so checking the maximum magnitude also rejects NaN.
    """
    max_magnitude = greatest(
        array_max("embedding").cast("double"), -array_min("embedding").cast("double")
    )
    has_no_nulls = array_size(array_compact("embedding")) == array_size("embedding")
    projected_df = vectors.select(col("vec_id").cast("bigint"), "embedding")
    return projected_df.filter(
        col("vec_id").isNotNull()
        & has_no_nulls
        & (max_magnitude > 0)
        & (max_magnitude < math.inf)
    )


def _top_k_per_query(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _scan_lists(
    index: VectorIndex,
    probes_df: DataFrame,
    critical_ratios: list[float],
    k: int,
    tile_rows: int,
) -> DataFrame:
    quantizer = index.quantizer
    queries_per_list = _count_rows_per_list(probes_df)

    def get_bucket_count(row_counts: dict[int, int]) -> Column:
        buckets_per_list = (
            math.ceil(row_counts.get(list_id, 0) / tile_rows)
            for list_id in range(len(quantizer.centroids))
        )
        return get(_int_array_literal(buckets_per_list), "list_id")

    def group_by_tile(
        df: DataFrame,
        key: str,
        this_side: tuple[str, Column],
        other_side: tuple[str, Column],
    ):
        """Hash each row to one bucket on its own side, and replicate it across all buckets of the other side."""
        bucketed_df = df.filter(other_side[1] > 0).withColumn(
            this_side[0], pmod(F.hash(key), this_side[1])
        )
        replicated_df = bucketed_df.withColumn(
            other_side[0], explode(sequence(lit(0), other_side[1] - 1))
        )
        return replicated_df.groupBy("list_id", "shard", "batch")

    def scan_tile(queries: pa.Table, entries: pa.Table) -> pa.Table:
        return _scan_tile(quantizer, queries, entries, critical_ratios, k)

    index_side = ("shard", get_bucket_count(index.list_sizes))
    query_side = ("batch", get_bucket_count(queries_per_list))
    tiles = group_by_tile(probes_df, "query_id", query_side, index_side).cogroup(
        group_by_tile(index.entries, "vec_id", index_side, query_side)
    )
    return tiles.applyInArrow(scan_tile, "query_id bigint, vec_id bigint, score double")


def _scan_tile(
    quantizer: Quantizer,
    queries: pa.Table,
    entries: pa.Table,
    critical_ratios: list[float],
    k: int,
) -> pa.Table:
    query_ids = queries["query_id"].to_numpy()
    vec_ids = entries["vec_id"].to_numpy()
    if not (len(query_ids) and len(vec_ids)):
        return pa.table(
            {"query_id": query_ids[:0], "vec_id": vec_ids[:0], "score": np.zeros(0)}
        )
    query_matrix = quantizer.matrix(queries["embedding"])
    lower_bounds = queries["floor"].to_numpy()
    blocks = [
        entries[name].combine_chunks().flatten().to_numpy()
        for name in _block_columns(quantizer)
    ]
    rotated_entries = Rotated(
        entries["norm"].to_numpy(),
        [block.reshape(len(vec_ids), -1) for block in blocks],
    )
    query_idx, entry_idx = select_top_k_candidates(
        quantizer.rotate(query_matrix),
        rotated_entries,
        lower_bounds,
        critical_ratios,
        query_ids[:, None] != vec_ids,
        k,
    )
    scores = exact_scores(
        query_matrix, quantizer.matrix(entries["embedding"]), query_idx, entry_idx
    )
    top_k = np.lexsort((vec_ids[entry_idx], -scores, query_idx))[
        ragged_arange(np.bincount(query_idx)) < k
    ]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": vec_ids[entry_idx[top_k]],
            "score": scores[top_k],
        }
    )


def _count_rows_per_list(df: DataFrame) -> dict[int, int]:
    return dict(df.groupBy("list_id").count().collect())


def _int_array_literal(values) -> Column:
    return expr(f"CAST(array({', '.join(map(str, values))}) AS array<int>)")


def _block_columns(quantizer: Quantizer) -> Iterator[str]:
    return (f"block_{i}" for i in range(len(quantizer.block_ends)))


def _matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padded or truncated to `dimension` columns.

    Truncating a query is safe because its extra components would only be multiplied by zeros.
    """
    array = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    lengths = array.value_lengths().to_numpy()
    padded = np.zeros((len(array), lengths.max(initial=dimension)))
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = array.flatten().to_numpy()
    return padded[:, :dimension]


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _split_into_batches(vectors: np.ndarray, centroids: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        vectors, len(vectors) * len(centroids) // _PRODUCTS_PER_BATCH + 1
    )


def _nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = np.square(centroids).sum(axis=1) / 2
    assignments = [
        np.argmax(batch @ centroids.T - half_squared_norms, axis=1)
        for batch in _split_into_batches(vectors, centroids)
    ]
    return np.concatenate(assignments).astype(np.int32)


def _fit_k_means(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit k-means centroids. The sample is already shuffled, so its first rows serve as a random initialisation."""
    centroids = (
        sample[:n_clusters].copy() if len(sample) else np.zeros((1, sample.shape[1]))
    )
    for _ in range(_TRAINING_ROUNDS):
        assignments = _nearest_centroid(sample, centroids)
        for cluster_id in np.unique(assignments):
            centroids[cluster_id] = sample[assignments == cluster_id].mean(axis=0)
    return centroids


def _estimate_probe_count(
    quantizer: Quantizer, sample: np.ndarray, k: int, recall: float
) -> int:
    """Estimate how many lists a query must probe to reach `recall`.

    Neighbours are farther apart in a sample than in the full table, so this tends to overestimate.
    """
    if recall >= 1 or len(sample) <= 2 * k:
        return len(quantizer.centroids)
    queries = sample[:_TRIAL_QUERIES]
    scores = queries @ sample.T
    np.fill_diagonal(scores, -np.inf)
    neighbour_list_ids = _nearest_centroid(sample, quantizer.centroids)[
        np.argpartition(scores, -k, axis=1)[:, -k:]
    ]
    probe_ranks = np.take_along_axis(
        np.argsort(quantizer.ranked_lists(queries), axis=1), neighbour_list_ids, axis=1
    )
    return int(np.quantile(probe_ranks, recall, method="higher")) + 1
