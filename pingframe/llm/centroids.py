"""Cluster vectors around centroids, sharded by dimension.

Vectors are cut into blocks of columns. A task that holds a block computes
exact partial distances to the same columns of the centroids; the partial
distances of a vector are added up by key, and the nearest centroid is taken.
Every block then averages its own columns of the next centroids. Only the
centroids themselves pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingframe.llm.columns import landed
from pingframe.llm.vectors import matrix, products, usable

# Columns in a block, and vectors that travel together.
BLOCK_COLUMNS, CHUNK_ROWS = 16, 1_024
# Components become whole numbers of this fraction; larger ones than this
# would not leave room for their squares.
STEPS, LARGEST = 256, float(1 << 19)


def whole_numbers(vectors: pa.Array, components: int) -> np.ndarray:
    return np.floor(STEPS * matrix(vectors, components)).astype(np.int64)


def _slices(vectors: DataFrame, components: int) -> DataFrame:
    """chunk, block, keys (in the first block only) and numbers of each block
    of columns of up to CHUNK_ROWS vectors."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            numbers = whole_numbers(batch.column(1), components)
            for start in range(0, len(numbers), CHUNK_ROWS):
                part, keys = numbers[start:start + CHUNK_ROWS], batch.column(0).slice(start, CHUNK_ROWS).to_pylist()
                blocks = range(0, components, BLOCK_COLUMNS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk] * len(blocks), pa.int64()), pa.array(range(len(blocks)), pa.int32()),
                     pa.array([keys if first == 0 else None for first in blocks], pa.list_(pa.int64())),
                     pa.array([part[:, first:first + BLOCK_COLUMNS].tobytes() for first in blocks], pa.binary())],
                    names=["chunk", "block", "keys", "numbers"])
                chunk += 1

    return (vectors.mapInArrow(cut, "chunk long, block int, keys array<long>, numbers binary")
            .repartition("chunk", "block").checkpoint())


def _columns(centroids: np.ndarray, block: int) -> np.ndarray:
    return centroids[:, block * BLOCK_COLUMNS:(block + 1) * BLOCK_COLUMNS]


def _assign(slices: DataFrame, centroids: np.ndarray) -> DataFrame:
    """chunk, keys, and each vector's nearest centroid and squared distance."""
    shared = slices.sparkSession.sparkContext.broadcast(centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in enumerate(batch.column("block").to_pylist()):
                near = _columns(shared.value, block)
                ours = np.frombuffer(batch.column("numbers")[row].as_buffer(), dtype=np.int64).reshape(-1, near.shape[1])
                partial = (ours ** 2).sum(axis=1)[:, None] - 2 * products(ours, near) + (near ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("chunk").slice(row, 1), batch.column("keys").slice(row, 1), pa.array([partial.tobytes()], pa.binary())],
                    names=["chunk", "keys", "partial"])

    def nearest(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_buffer(), dtype=np.int64) for part in table.column("partial"))
        total = total.reshape(-1, len(shared.value))
        best = total.argmin(axis=1)
        keys = next(k for k in table.column("keys").to_pylist() if k is not None)
        return pa.table({"chunk": table.column("chunk")[:1], "keys": pa.array([keys], pa.list_(pa.int64())),
                         "clusters": pa.array([best.astype(np.int32)], pa.list_(pa.int32())),
                         "distances": pa.array([total[np.arange(len(best)), best]], pa.list_(pa.int64()))})

    return (slices.mapInArrow(measure, "chunk long, keys array<long>, partial binary").groupBy("chunk")
            .applyInArrow(nearest, "chunk long, keys array<long>, clusters array<int>, distances array<long>"))


def _averaged(slices: DataFrame, assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The next centroids: the floor of the mean of every cluster's vectors."""
    count, components = centroids.shape
    blocks = -(-components // BLOCK_COLUMNS)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, numbers, clusters in zip(*(batch.column(c) for c in ("block", "numbers", "clusters"))):
                members = clusters.values.to_numpy()
                numbers = np.frombuffer(numbers.as_buffer(), dtype=np.int64).reshape(len(members), -1)
                # The last column counts the members.
                numbers = np.hstack([numbers, np.ones((len(members), 1), dtype=np.int64)])
                belongs = (members == np.arange(count)[:, None]).astype(np.int64)
                totals[block.as_py()] = totals.get(block.as_py(), 0) + products(belongs, numbers.T)
        for block, total in totals.items():
            cluster, column = np.indices((count, total.shape[1] - 1)).reshape(2, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cluster), pa.array(block * BLOCK_COLUMNS + column), pa.array(total[:, :-1].ravel()),
                 pa.array(total[cluster, -1])], names=["cluster", "place", "total", "members"])

    labels = assigned.select("chunk", "clusters", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    sums = (slices.join(labels, ["chunk", "block"]).select("block", "numbers", "clusters")
            .mapInArrow(add, "cluster long, place long, total long, members long")
            .groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("members").alias("members")))
    moved = (sums.filter(F.col("members") > 0)
             .select("cluster", "place", F.expr("(total - pmod(total, members)) div members").alias("mean")).toPandas())
    centroids = centroids.copy()
    centroids[moved["cluster"], moved["place"]] = moved["mean"]
    return centroids


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = 40, rounds: int = 5,
                    components: int = 64, seed: str = "2") -> DataFrame:
    """Cluster all vectors by Lloyd's algorithm in exact whole numbers.

    Components are rounded down to steps of 1/STEPS. The first centroids are
    the vectors whose keys have the smallest SHA-256 with the seed. Ties go to
    the centroid with the smaller number, and one that loses all its vectors
    stays where it is. Returns the key, cluster, distance (squared),
    cluster_inertia and inertia (distances summed over the cluster and over
    all) and centroid_sha256, a digest of the final centroid.

    Null vectors, those of another number of components, and those with a null,
    infinite or too large component (LARGEST) take no part. Equal vectors and
    repeated or null keys are rows like any other. With fewer vectors than
    clusters, every vector starts one.
    """
    kept = (vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"))
            .filter(usable(F.col("vector"), components, LARGEST)))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = kept.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).select("vector").toArrow()
    centroids = whole_numbers(first.column(0), components)
    slices = _slices(kept, components)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _averaged(slices, _assign(slices, centroids), centroids)
    found = (_assign(slices, centroids).select(F.explode(F.arrays_zip("keys", "clusters", "distances")).alias("one"))
             .select(F.col("one.keys").alias(key), F.col("one.clusters").alias("cluster"), F.col("one.distances").alias("distance"))
             .checkpoint())
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(number, inertia[number], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[number])).encode()).hexdigest())
             for number in sorted(inertia)]
    about = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every landed embedding."""
    return cluster_vectors(landed(spark, folder, "embeddings"))
