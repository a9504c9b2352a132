"""K-means per client: seeded starts, assignment, update and iterations.

Centroids of all clients live in one small table, one row per client with
a k × d array.  Each iteration is a join of the training rows to that
table and one grouped aggregation per client holding, for every cluster,
its member count and coordinate sums (and the cost), so a hot client is
reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedframe.functions.seeded import uniform
from fedframe.functions.vectors import WIDTH, sqdist
from fedframe.operators.ranking import RANGE_WIDTH, smallest_k
from fedframe.session import join_small, write_table

K = 2
ITERATIONS = 10


def seeded_starts(rows: DataFrame, k: int = K) -> DataFrame:
    """The k rows of least u(kinit, client_id, row_idx) per client.

    Returns client_id, cluster_id, row_idx, centroid; clients with fewer
    than k rows get none.
    """
    keyed = (rows.withColumn("_u", uniform("kinit", "client_id", "row_idx"))
             .withColumn("_part", F.expr(f"sample_id div {RANGE_WIDTH}")))
    top = smallest_k(keyed, ["client_id"], ["_u", "row_idx"], k, rank_col="cluster_id",
                     bucket="_part")
    enough = keyed.groupBy("client_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= k)
    return (top.join(enough, "client_id", "left_semi")
            .select("client_id", F.col("cluster_id").cast("int"), "row_idx",
                    F.col("features").alias("centroid")))


def short_clients(rows: DataFrame, k: int = K) -> DataFrame:
    """Clients with too few rows to start k clusters."""
    return (rows.groupBy("client_id").agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") < k))


def as_matrix(starts: DataFrame) -> DataFrame:
    """(client_id, cluster_id, centroid) rows → one row per client with ``cents``."""
    return (starts.groupBy("client_id")
            .agg(F.array_sort(F.collect_list(F.struct("cluster_id", "centroid"))).alias("_c"))
            .select("client_id", F.transform("_c", lambda e: e["centroid"]).alias("cents")))


def nearest(features, cents, k: int = K, width: int = WIDTH):
    """(cluster, squared distance) of the nearest centroid; ties to the lower index."""
    dists = [sqdist(features, F.col(cents)[c], width) for c in range(k)]
    best, best_d = F.lit(0), dists[0]
    for c in range(1, k):
        best = F.when(dists[c] < best_d, F.lit(c)).otherwise(best)
        best_d = F.least(best_d, dists[c])
    return best.cast("int"), best_d


def assign(rows: DataFrame, cents: DataFrame, k: int = K, width: int = WIDTH) -> DataFrame:
    """Rows with cluster_id and sq_distance under their client's centroids."""
    joined = join_small(rows, cents, "client_id")
    cluster, dist = nearest("features", "cents", k, width)
    return joined.withColumn("cluster_id", cluster).withColumn("sq_distance", dist)


def update(assigned: DataFrame, cents: DataFrame, k: int = K, width: int = WIDTH) -> DataFrame:
    """New centroids per client from assigned rows; an empty cluster keeps its centroid.

    Returns client_id, cents, members (array of counts), cost (Σ distance
    to the centroids the rows were assigned under).
    """
    aggs = [F.sum("sq_distance").alias("cost")]
    for c in range(k):
        hit = F.col("cluster_id") == c
        aggs.append(F.count_if(hit).alias(f"n{c}"))
        aggs += [F.sum(F.when(hit, F.col("features")[j])).alias(f"s{c}_{j}") for j in range(width)]
    sums = assigned.groupBy("client_id").agg(*aggs).join(cents, "client_id")
    new = []
    for c in range(k):
        mean = F.array(*[F.col(f"s{c}_{j}") / F.col(f"n{c}") for j in range(width)])
        new.append(F.when(F.col(f"n{c}") > 0, mean).otherwise(F.col("cents")[c]))
    return sums.select("client_id", F.array(*new).alias("cents"),
                       F.array(*[F.col(f"n{c}") for c in range(k)]).alias("members"), "cost")


def iterate(rows: DataFrame, start: DataFrame, run: str, iterations: int = ITERATIONS,
            k: int = K, width: int = WIDTH, final_cost: bool = False) -> DataFrame:
    """Run ``iterations`` assign/update steps, writing the centroids each time.

    Returns one row per (client_id, iteration) with the centroids after
    that many updates, the member counts of the update that produced them
    and the cost under the centroids before it.  With ``final_cost`` one
    more assignment pass adds the cost under the final centroids.
    """
    cents = start
    for it in range(1, iterations + 1):
        step = update(assign(rows, cents, k, width), cents, k, width)
        step = step.withColumn("iteration", F.lit(it))
        cents = write_table(step, f"{run}/centroids/iteration={it:03d}").select(
            "client_id", "cents")
    history = rows.sparkSession.read.parquet(f"{run}/centroids")
    if final_cost:
        last = assign(rows, cents, k, width).groupBy("client_id").agg(
            F.sum("sq_distance").alias("final_cost"))
        history = history.join(last.withColumn("iteration", F.lit(iterations)),
                               ["client_id", "iteration"], "left")
    return history


def matrix_long(per_client: DataFrame, k: int = K) -> DataFrame:
    """client_id, cluster_id, centroid, n_members from the array form."""
    return per_client.select(
        "client_id", F.posexplode(F.arrays_zip("cents", "members")).alias("cluster_id", "z")
    ).select("client_id", F.col("cluster_id").cast("int"), F.col("z.cents").alias("centroid"),
             F.col("z.members").alias("n_members"))


def average_by_index(per_client: DataFrame, k: int = K, width: int = WIDTH) -> DataFrame:
    """Unweighted mean of client centroids by (cluster_id, feature_index)."""
    aggs = [F.avg(F.col("cents")[c][j]).alias(f"m{c}_{j}") for c in range(k) for j in range(width)]
    merged = per_client.agg(F.count(F.lit(1)).alias("n_clients"), *aggs)
    cells = F.array(*[F.struct(F.lit(c).alias("cluster_id"), F.lit(j).alias("feature_index"),
                               F.col(f"m{c}_{j}").alias("value"))
                      for c in range(k) for j in range(width)])
    return (merged.filter(F.col("n_clients") > 0)
            .select(F.explode(cells).alias("e"), "n_clients")
            .select("e.cluster_id", "e.feature_index", "e.value", "n_clients"))
