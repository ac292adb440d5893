"""Groups of similar vectors round centroids, in exact integer arithmetic.

Each vector's distances to a few fixed pivots are stored once. In every round
the centroids' distances to the same pivots are known too, and by the triangle
inequality a vector is at least as far from a centroid as their distances to
any pivot differ. So only centroids whose bound does not exceed the best
distance found so far are compared in full.

All distances are squared and whole numbers, so neither the order of rows nor
their partitions can change a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborcast.llm.vectors import all_finite, as_doubles, lists, matrix
from arborcast.session import work_dir
from arborcast.sources.tables import read_table

# Squared distances of vectors with larger whole components may not fit into 64 bits.
LARGEST = 1 << 27
_SLACK = 1e-9  # rounding of square roots must not rule out a centroid


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two matrices of whole numbers."""
    gap = a - b
    return np.einsum("ij,ij->i", gap, gap)


def pivot_distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(squared(x, p)) for p in pivots], axis=1)


def nearest(x: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid and the squared distance; ties go to the smaller number."""
    of_centroids = pivot_distances(centroids, pivots)
    bound = np.zeros((len(x), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, p, None] - of_centroids[None, :, p]), out=bound)
    order = np.argsort(bound, axis=1, kind="stable")
    cluster = order[:, 0].copy()
    best = squared(x, centroids[cluster])
    for step in range(1, len(centroids)):
        candidate = order[:, step]
        least = np.take_along_axis(bound, candidate[:, None], 1)[:, 0]
        rows = np.flatnonzero(least * (1 - _SLACK) <= np.sqrt(best))
        if not len(rows):  # later bounds are larger still
            break
        other = candidate[rows]
        distance = squared(x[rows], centroids[other])
        nearer = (distance < best[rows]) | ((distance == best[rows]) & (other < cluster[rows]))
        best[rows[nearer]], cluster[rows[nearer]] = distance[nearer], other[nearer]
    return cluster, best


def spread_pivots(seeds: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the vectors, each as far as can be from those before it."""
    chosen, gap = [0], squared(seeds, seeds[0])
    while len(chosen) < count and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, squared(seeds, seeds[chosen[-1]]))
    return seeds[chosen]


def _with_pivots(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch["v"], np.int64)
                yield pa.RecordBatch.from_arrays([batch["id"], batch["v"], lists(pivot_distances(x, pivots))], ["id", "v", "far"])
    return rows.mapInArrow(measure, f"id {rows.schema['id'].dataType.simpleString()}, v array<bigint>, far array<double>")


def _sums(stored: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> list:
    """Per cluster and component: number of vectors and sum of their values."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch["v"], np.int64)
                cluster, _ = nearest(x, matrix(batch["far"]), centroids, pivots)
                found, place, count = np.unique(cluster, return_inverse=True, return_counts=True)
                total = np.zeros((len(found), x.shape[1]), np.int64)
                np.add.at(total, place, x)
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(count), lists(total)], ["cluster", "n", "total"])
    parts = stored.mapInArrow(add, "cluster int, n bigint, total array<bigint>")
    return (parts.select("cluster", "n", F.posexplode("total").alias("place", "value"))
            .groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum("value").alias("value")).collect())


def _assigned(stored: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> DataFrame:
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(matrix(batch["v"], np.int64), matrix(batch["far"]), centroids, pivots)
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])
    return stored.mapInArrow(assign, f"id {stored.schema['id'].dataType.simpleString()}, cluster int, distance bigint")


def cluster_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dimensions: int = 64,
                    clusters: int = 40, rounds: int = 5, scale: int = 256, seed: str = "2:", pivots: int = 12) -> DataFrame:
    """Cluster of every usable vector after ``rounds`` rounds of k-means on whole numbers.

    A component x counts as floor(``scale`` * x). The first centroids are the
    vectors whose id, after ``seed``, has the smallest SHA-256; with fewer
    vectors there are fewer clusters. A centroid without vectors stays where it is.

    Vectors with another length, or with a null, NaN or infinite component, are
    left out, as are components of ``LARGEST`` or more after scaling. Rows that
    repeat an id or a vector count each by itself, and a null id is kept. Other
    columns are ignored. An empty table gives an empty result.

    Returns the id, ``cluster``, squared ``distance``, its sum over the cluster
    and over all vectors, and a digest of the cluster's centroid.
    """
    spark, path = rows.sparkSession, work_dir(rows.sparkSession, "clusters")
    whole = F.transform(as_doubles(vector_col), lambda v: F.floor(v * scale))
    usable = (rows.filter((F.size(vector_col) == dimensions) & all_finite(vector_col))
              .filter(F.forall(as_doubles(vector_col), lambda v: F.abs(v * scale) < LARGEST))
              .select(F.col(id_col).alias("id"), whole.alias("v")))
    order = F.sha2(F.concat(F.lit(seed), F.col("id").cast("string")), 256)
    first = usable.orderBy(order.asc_nulls_last(), "v").limit(clusters).collect()
    centroids = np.array([r.v for r in first], np.int64).reshape(len(first), dimensions)
    fixed = spread_pivots(centroids, pivots) if first else centroids
    _with_pivots(usable, fixed).write.parquet(f"{path}/vectors")
    stored = spark.read.parquet(f"{path}/vectors")
    for _ in range(rounds):
        new = centroids.copy()
        for cluster, place, n, value in _sums(stored, centroids, fixed):
            new[cluster, place] = value // n
        centroids = new
    _assigned(stored, centroids, fixed).write.parquet(f"{path}/clusters")
    done = spark.read.parquet(f"{path}/clusters")
    inertia = {r.cluster: r.total for r in done.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    table = spark.createDataFrame([(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
                                  "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    # One row per cluster, so at most ``clusters`` rows are broadcast.
    return done.join(F.broadcast(table), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia",
                                                           "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings of the corpus."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
