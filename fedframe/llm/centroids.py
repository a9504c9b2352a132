"""K-means over integer vectors by an incremental distance matrix.

Every vector keeps its exact dot product with every centroid.  When centroids
move, a dot product changes only by the components that moved, so a round adds
those products and picks the nearest centroid again.  All numbers are integers:
results do not depend on how the rows are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedframe.functions.vectors import all_finite_array
from fedframe.session import Versions, read_table

CLUSTERS = 8
ROUNDS = 10
WIDTH = 64
SCALE = 1024
SEED = 3
#: Components below this size keep every distance of up to 64 of them within 64 bits.
LARGEST = 1 << 27


def integer_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                    width: int = WIDTH, scale: int = SCALE) -> DataFrame:
    """(vec_id, x) of the vectors with ``width`` finite components, each as floor(scale · component)."""
    whole = F.transform("x", lambda v: F.floor(F.lit(float(scale)) * v.cast("double")).cast("int"))
    return (vectors.select(F.col(embedding).alias("x"), F.col(vec_id).cast("long").alias("vec_id"))
            .where((F.size("x") == width) & all_finite_array("x")).select("vec_id", whole.alias("x")))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _lists(matrix: np.ndarray) -> pa.ListArray:
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * width, pa.int32()), matrix.ravel())


def reassign(state: DataFrame, old: np.ndarray, new: np.ndarray) -> DataFrame:
    """``state`` (vec_id, x, dots) with its dot products moved from centroids ``old`` to ``new``.

    Adds the nearest centroid as ``cluster`` (ties: the smaller number) and the
    squared ``distance`` to it.
    """
    k, width = new.shape
    moves = [(c, np.flatnonzero(step), step[step != 0]) for c, step in enumerate(new - old) if step.any()]
    lengths = (new * new).sum(axis=1)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, dots = _matrix(batch.column("x"), width), _matrix(batch.column("dots"), k)
            if np.abs(x).max(initial=0) >= LARGEST:
                raise OverflowError(f"a scaled component is not below {LARGEST}, so distances could exceed 64 bits")
            for centroid, components, steps in moves:
                dots[:, centroid] += x[:, components] @ steps
            distances = (x * x).sum(axis=1)[:, None] - 2 * dots + lengths
            cluster = distances.argmin(axis=1)
            columns = [batch.column("vec_id"), batch.column("x"), _lists(dots), pa.array(cluster, pa.int32()),
                       pa.array(distances[np.arange(len(x)), cluster])]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "x", "dots", "cluster", "distance"])
    return state.select("vec_id", "x", "dots").mapInArrow(
        move, "vec_id long, x array<int>, dots array<long>, cluster int, distance long")


def moved_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Componentwise floor of the mean of each cluster; an empty cluster keeps its centroid."""
    sums = [F.sum(F.col("x")[j]).alias(f"s{j}") for j in range(centroids.shape[1])]
    new = centroids.copy()
    for row in state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect():
        new[row.cluster] = [total // row.n for total in row[2:]]
    return new


def starting_centroids(vectors: DataFrame, k: int, seed: int = SEED) -> np.ndarray:
    """The ``k`` vectors with the smallest hashes of seed and id, in that order; rows without an id come last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array([row.x for row in vectors.orderBy(order.asc_nulls_last(), "x").limit(k).collect()], np.int64)


def cluster_vectors(vectors: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, vec_id: str = "vec_id",
                    embedding: str = "embedding", width: int = WIDTH, scale: int = SCALE,
                    seed: int = SEED) -> tuple[DataFrame, list[list[int]]]:
    """Clusters of all usable vectors after ``rounds`` rounds, and the final centroids.

    The table has the columns vec_id, x (the integer vector), dots (its products with
    all centroids), cluster and distance.  Vectors that are null, of another width or hold null or
    non-finite components are left out; repeated rows are vectors of their own;
    other columns are ignored.  With fewer than ``k`` vectors each starts a
    centroid, and an empty table gives no rows and no centroids.  Only sums of
    the ``k`` clusters reach the driver.
    """
    kept = integer_vectors(vectors, vec_id, embedding, width, scale)
    centroids = starting_centroids(kept, k, seed).reshape(-1, width)
    versions = Versions(vectors.sparkSession, "clusters")
    state = kept.withColumn("dots", F.array_repeat(F.lit(0).cast("long"), len(centroids)))
    if not len(centroids):
        nowhere = [F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("long").alias("distance")]
        return state.select("*", *nowhere), []
    state = versions.write(reassign(state, np.zeros_like(centroids), centroids))
    for _ in range(rounds):
        moved = moved_centroids(state, centroids)
        if (moved == centroids).all():
            break
        state = versions.write(reassign(state, centroids, moved))
        centroids = moved
    return state, centroids.tolist()


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every usable embedding, with the inertia and a checksum of its centroid."""
    clustered, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    inertia = {row.cluster: row.inertia for row in
               clustered.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    sums = [(c, inertia[c], sum(inertia.values()),
             hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c in sorted(inertia)]
    per_cluster = spark.createDataFrame(
        sums, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (clustered.join(F.broadcast(per_cluster), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
