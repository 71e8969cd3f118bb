"""Lloyd's k-means in exact integer arithmetic, sharded by dimension.

Vectors are split by row into *tiles*, and each tile by column into *shards*. A task processes blocks of one shard and
needs only that shard's slice of the centroids. In each iteration, tasks compute partial squared distances,
`reduceByKey` sums them per tile to find the nearest centroid, and the labels are sent back to the shards, which each
update their own slice. The vectors are shuffled once, and only the centroids are collected to the driver.
"""

import hashlib
import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    broadcast,
    col,
    concat,
    count,
    expr,
    greatest,
    lit,
    sha2,
)

from civiclake.llm.arrays import list_array
from civiclake.scratch import new_scratch_path, spill

# Approximate number of cells per tile, in its vector matrix or its distance matrix, whichever is larger.
TILE_CELLS = 1 << 19
_LARGEST_BIGINT = (1 << 63) - 1
_BLOCK_KEY = ("tile", "shard")


@dataclass(frozen=True)
class ClusteringResult:
    # Integer matrix with one row per cluster.
    centroids: np.ndarray
    # Materialised assignments: vec_id, cluster and squared distance.
    members: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    k: int = 8,
    max_iterations: int = 10,
    scale: int = 1024,
    seed: int = 3,
    shard_dimensions: int = 16,
    tile_cells: int = TILE_CELLS,
) -> ClusteringResult:
    """Run k-means on `vectors` (`vec_id`, `embedding`), quantising each component x to floor(`scale` * x).

    The initial centroids are the `k` vectors with the smallest SHA-256 of "<seed>:<vec_id>", or all vectors if there
    are fewer. Each iteration sets a centroid to the floor of its members' mean; empty clusters keep their centroid. A
    final pass then assigns every vector. Ties go to the lowest cluster id. The result does not depend on
    `shard_dimensions` or `tile_cells`.

    A vector is dropped if it is null, its length is not `dimensions`, or a component is null or non-finite after
    scaling. Duplicate rows each count, and null ids are picked last as initial centroids. Integer types are widened to
    fit the largest component; a distance that overflows 64 bits is reported as null. Other columns are ignored, and
    empty input yields no centroids and no members.
    """
    spark = vectors.sparkSession
    valid_df = _filter_valid_vectors(vectors, dimensions, scale)
    n_vectors, max_abs = valid_df.agg(count("*"), F.max("largest")).first()
    plan = _Plan.of(
        dimensions,
        scale,
        shard_dimensions,
        max(tile_cells // max(dimensions, k), 1),
        max_abs or 0,
    )
    hash_order = sha2(
        concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256
    ).asc_nulls_last()
    initial_vectors = (
        valid_df.orderBy(hash_order, "embedding")
        .limit(k)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    centroids = _to_integer_array(plan.quantised(initial_vectors), plan.distance_type)

    # Coalesce small input partitions, since each tile adds overhead to every iteration.
    coalesced = valid_df.coalesce(
        max(n_vectors // plan.tile_rows, spark.sparkContext.defaultParallelism)
    )
    blocks = plan.store_blocks(coalesced, new_scratch_path(spark, "blocks"))
    cached_blocks = (
        blocks.drop("ids")
        .repartition(*_BLOCK_KEY)
        .sortWithinPartitions(*_BLOCK_KEY)
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        for _ in range(max_iterations if n_vectors else 0):
            previous, centroids = centroids, plan.moved(
                cached_blocks, plan.nearest(blocks, centroids), centroids
            )
            if np.array_equal(previous, centroids):
                break
    finally:
        cached_blocks.unpersist()
    assignments = plan.nearest(blocks, centroids).map(_tile_assignments_to_lists)
    assignments_df = spark.createDataFrame(
        assignments,
        "tile bigint, labels array<int>, sums array<bigint>",
        verifySchema=False,
    )
    with_ids = assignments_df.join(
        blocks.filter("shard = 0").select("tile", "ids"), "tile"
    )
    members, _ = spill(
        with_ids.selectExpr(
            "inline(arrays_zip(ids, labels, sums)) AS (vec_id, cluster, distance)"
        )
    )
    return ClusteringResult(centroids, members)


def with_cluster_summaries(clustering: ClusteringResult) -> DataFrame:
    """Return the members with `cluster_inertia`, total `inertia` and `centroid_sha256` added.

    Inertia is the sum of squared distances, or null if it overflows 64 bits. The checksum is computed over the
    centroid's comma-separated components.
    """
    members = clustering.members
    centroids = clustering.centroids.tolist()
    distance_sum = F.sum(
        expr(f"coalesce(cast(distance AS decimal(38, 0)), {_LARGEST_BIGINT + 1})")
    )
    inertias = {
        cluster: int(inertia)
        for cluster, inertia in members.groupBy("cluster").agg(distance_sum).collect()
    }
    inertia = _to_bigint_or_none(sum(inertias.values()))
    serialised = (",".join(map(str, centroid)).encode() for centroid in centroids)
    summaries = {
        "cluster": pa.array(range(len(centroids)), pa.int32()),
        "cluster_inertia": pa.array(
            [
                _to_bigint_or_none(inertias.get(cluster, 0))
                for cluster in range(len(centroids))
            ],
            pa.int64(),
        ),
        "inertia": pa.array([inertia] * len(centroids), pa.int64()),
        "centroid_sha256": pa.array(
            [hashlib.sha256(text).hexdigest() for text in serialised], pa.string()
        ),
    }
    summaries_df = broadcast(members.sparkSession.createDataFrame(pa.table(summaries)))
    return members.join(summaries_df, "cluster").select(
        *members.columns, *list(summaries)[1:]
    )


@dataclass(frozen=True)
class _Plan:
    """The tile and shard layout, and the narrowest dtypes that keep components, distances and sums exact.

    Components wider than 64 bits are stored as doubles, processed as Python integers and summed in 64-bit limbs.
    """

    dimensions: int
    scale: int
    n_shards: int
    tile_rows: int
    component_type: np.dtype
    distance_type: np.dtype
    sum_type: np.dtype
    n_limbs: int

    @classmethod
    def of(
        cls,
        dimensions: int,
        scale: int,
        shard_dimensions: int,
        tile_rows: int,
        max_abs: float,
    ) -> "_Plan":
        bound = int(max_abs) + 1
        limits = (bound, dimensions * (2 * bound) ** 2, tile_rows * bound)
        storage_type, *compute_types = (
            np.min_scalar_type(-limit - 1) for limit in limits
        )
        layout = (
            dimensions,
            scale,
            math.ceil(dimensions / shard_dimensions),
            tile_rows,
        )
        return cls(
            *layout,
            np.dtype(float) if storage_type.hasobject else storage_type,
            *compute_types,
            math.ceil(bound.bit_length() / 64),
        )

    def quantised(self, embeddings: pa.Array) -> np.ndarray:
        components = (
            embeddings.flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, self.dimensions)
        )
        return np.floor(components * self.scale).astype(self.component_type)

    def store_blocks(self, vectors: DataFrame, path: str) -> DataFrame:
        """Write the blocks to a new `path`, partitioned by shard, and read them back. Only shard 0 holds the `ids`."""

        def split_into_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            size = self.tile_rows
            column_names = [*_BLOCK_KEY, "block", "ids"]
            tiles = (
                batch.slice(start, size)
                for batch in batches
                for start in range(0, len(batch), size)
            )
            for tile_id, tile in enumerate(
                tiles, TaskContext.get().partitionId() << 32
            ):
                buffers = [
                    block.tobytes()
                    for block in self._slices(self.quantised(tile["embedding"]))
                ]
                ids = list_array(
                    tile["vec_id"], np.array([0, *[len(tile)] * self.n_shards])
                )
                yield pa.record_batch(
                    [[tile_id] * self.n_shards, np.arange(self.n_shards), buffers, ids],
                    column_names,
                )

        blocks = vectors.mapInArrow(
            split_into_blocks,
            "tile bigint, shard bigint, block binary, ids array<bigint>",
        )
        blocks.write.parquet(path, partitionBy="shard")
        return vectors.sparkSession.read.schema(blocks.schema).parquet(path)

    def nearest(self, blocks: DataFrame, centroids: np.ndarray) -> RDD:
        """Return each vector's nearest centroid and its squared distance to it, keyed by tile."""
        slices = self._slices(centroids)
        label_type = np.min_scalar_type(len(centroids))

        def compute_partial_distances(
            row: tuple[int, int, bytes],
        ) -> tuple[int, np.ndarray]:
            tile, shard, block_bytes = row
            block = self._matrix(block_bytes, slices[shard], self.distance_type)
            centroid_slice = slices[shard]
            squared_norms = [
                np.square(matrix).sum(axis=1, dtype=self.distance_type)
                for matrix in (block, centroid_slice)
            ]
            return tile, squared_norms[0][:, None] + squared_norms[1] - 2 * (
                block @ centroid_slice.T
            )

        distances = (
            blocks.select(*_BLOCK_KEY, "block")
            .rdd.map(compute_partial_distances)
            .reduceByKey(add)
        )
        return distances.mapValues(
            lambda sums: (sums.argmin(axis=1).astype(label_type), sums.min(axis=1))
        )

    def moved(
        self, cached_blocks: DataFrame, assignments: RDD, centroids: np.ndarray
    ) -> np.ndarray:
        """Return the centroids after one iteration. The labels are shuffled to `cached_blocks`, which stay in place."""
        slices = self._slices(centroids)
        label_type = np.min_scalar_type(len(centroids))
        key_cols = ["shard", "limb", "cluster", "column"]

        def compute_partial_sums(
            block_table: pa.Table, label_table: pa.Table
        ) -> pa.Table:
            shard = block_table["shard"][0].as_py()
            labels = np.frombuffer(label_table["labels"][0].as_py(), label_type)
            clusters, inverse, sizes = np.unique(
                labels.astype(np.int64), return_inverse=True, return_counts=True
            )
            sums = np.zeros((len(clusters), slices[shard].shape[1]), self.sum_type)
            np.add.at(
                sums,
                inverse,
                self._matrix(
                    block_table["block"][0].as_py(), slices[shard], self.sum_type
                ),
            )
            limbs = [sums >> 64 * limb for limb in range(self.n_limbs)]
            totals = np.array([*(limb % (1 << 64) for limb in limbs[:-1]), limbs[-1]])
            limb, row, column = np.indices(totals.shape).reshape(3, -1)
            aggregates = [
                sizes[row],
                pa.array(totals.ravel().tolist(), pa.decimal128(38)),
            ]
            return pa.table(
                [[shard] * len(row), limb, clusters[row], column, *aggregates],
                [*key_cols, "size", "total"],
            )

        def update_centroid_slice(shard_sums: pa.Table) -> pa.Table:
            shards, limbs, clusters, columns, sizes, totals = (
                shard_sums.to_pydict().values()
            )
            sums = np.zeros(slices[shards[0]].shape, object)
            centroid_slice = slices[shards[0]].copy()
            for cluster, column, limb, total in zip(clusters, columns, limbs, totals):
                sums[cluster, column] += int(total) << 64 * limb
            centroid_slice[clusters, columns] = sums[clusters, columns] // sizes
            return pa.table(
                {"shard": shards[:1], "slice": [json.dumps(centroid_slice.tolist())]}
            )

        labels_df = cached_blocks.sparkSession.createDataFrame(
            assignments.flatMap(
                lambda tile: [
                    (tile[0], shard, tile[1][0].tobytes())
                    for shard in range(self.n_shards)
                ]
            ),
            "tile bigint, shard bigint, labels binary",
        )
        schema = f"{', '.join(f'{name} bigint' for name in key_cols)}, size bigint, total decimal(38, 0)"
        partial_sums = (
            cached_blocks.groupBy(*_BLOCK_KEY)
            .cogroup(labels_df.groupBy(*_BLOCK_KEY))
            .applyInArrow(compute_partial_sums, schema)
        )
        by_shard = partial_sums.groupBy(*key_cols).sum("size", "total").groupBy("shard")
        updated_slices = sorted(
            by_shard.applyInArrow(
                update_centroid_slice, "shard bigint, slice string"
            ).collect()
        )
        return np.hstack(
            [
                np.array(json.loads(slice_json), self.distance_type)
                for _, slice_json in updated_slices
            ]
        )

    def _slices(self, matrix: np.ndarray) -> list[np.ndarray]:
        return np.array_split(matrix, self.n_shards, axis=1)

    def _matrix(
        self, block: bytes, centroid_slice: np.ndarray, dtype: np.dtype
    ) -> np.ndarray:
        return _to_integer_array(
            np.frombuffer(block, self.component_type).reshape(
                -1, centroid_slice.shape[1]
            ),
            dtype,
        )


def _to_integer_array(values: np.ndarray, dtype: np.dtype) -> np.ndarray:
    return np.frompyfunc(int, 1, 1)(values) if dtype.hasobject else values.astype(dtype)


def _filter_valid_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Keep complete, finite vectors and add their maximum scaled magnitude as `largest`.

    Spark orders NaN above infinity, so the filter on `largest` also drops vectors containing NaN.
    """
    max_abs = (
        greatest(
            array_max("embedding").cast("double"),
            -array_min("embedding").cast("double"),
        )
        * scale
    )
    is_complete = (array_size("embedding") == dimensions) & (
        array_size(array_compact("embedding")) == dimensions
    )
    with_max_abs = vectors.select(
        col("vec_id").cast("bigint"), "embedding", max_abs.alias("largest")
    )
    return with_max_abs.filter(is_complete & (col("largest") < math.inf))


def _tile_assignments_to_lists(tile: tuple) -> tuple[int, list, list]:
    tile_id, (labels, distances) = tile
    return tile_id, labels.tolist(), list(map(_to_bigint_or_none, distances.tolist()))


def _to_bigint_or_none(value: int) -> int | None:
    return value if value <= _LARGEST_BIGINT else None
