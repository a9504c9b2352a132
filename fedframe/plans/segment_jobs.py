"""Customer segments by federated k-means: every nation clusters its own customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedframe.functions.seeded import uniform
from fedframe.functions.vectors import finite
from fedframe.operators import kmeans as km
from fedframe.session import new_run_dir, read_table, write_table

SEGMENTS = 4
FEATURES = 3


def buying_habits(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """client_id (the nation), c_custkey and features of every customer with a usable order.

    Features: balance in thousands, number of orders, mean order price in ten thousands.
    """
    bought = (orders.where(F.col("o_custkey").isNotNull() & finite(F.col("o_totalprice")))
              .groupBy(F.col("o_custkey").alias("c_custkey"))
              .agg(F.count(F.lit(1)).cast("double").alias("n"), F.avg("o_totalprice").alias("price")))
    known = customers.where(F.col("c_nationkey").isNotNull() & finite(F.col("c_acctbal")))
    return known.join(bought, "c_custkey").select(
        F.col("c_nationkey").cast("long").alias("client_id"), "c_custkey",
        F.array(F.col("c_acctbal") / 1000, F.col("n"), F.col("price") / 10000).alias("features"))


def _matrix(rows: list[list[float]]) -> F.Column:
    return F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in rows])


def customer_segments(spark: SparkSession, data_dir: str, k: int = SEGMENTS) -> DataFrame:
    """The nearest merged centroid of every customer.

    All nations start from the same ``k`` customers and iterate over their own;
    the merge is the unweighted mean by cluster, and is written.  Fewer than ``k``
    customers give no rows.
    """
    run = new_run_dir(spark, "customer_segments")
    rows = write_table(buying_habits(read_table(spark, data_dir, "customer"), read_table(spark, data_dir, "orders")),
                       f"{run}/customers")
    first = rows.orderBy(uniform("kshared", "c_custkey"), "c_custkey").limit(k).collect()
    if len(first) < k:
        return rows.limit(0).select("c_custkey", F.lit(0).alias("cluster_id"), F.lit(0.0).alias("sq_distance"))
    start = rows.select("client_id").distinct().withColumn("cents", _matrix([r.features for r in first]))
    history = km.iterate(rows, start, run, k=k, width=FEATURES)
    final = history.where(F.col("iteration") == km.ITERATIONS).select("client_id", "cents")
    merged = write_table(km.average_by_index(final, k, FEATURES), f"{run}/merged_centroids").collect()
    values = {(r.cluster_id, r.feature_index): r.value for r in merged}
    placed = rows.withColumn("cents", _matrix([[values[c, j] for j in range(FEATURES)] for c in range(k)]))
    cluster, distance = km.nearest("features", "cents", k, FEATURES)
    return placed.select("c_custkey", cluster.alias("cluster_id"), distance.alias("sq_distance"))
