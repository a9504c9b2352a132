"""Jobs for per-site k-means and its merge by cluster index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedframe.functions.seeded import uniform
from fedframe.operators import kmeans as km
from fedframe.session import new_run_dir, write_table
from fedframe.sources.samples import family_rows, read_samples, with_row_idx


def _rows(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    rows = with_row_idx(family_rows(read_samples(spark, data_dir), None))
    return write_table(rows.select("client_id", "sample_id", "row_idx", "features"),
                       f"{run}/training_rows")


def _starts(spark, data_dir, job):
    run = new_run_dir(spark, job)
    rows = _rows(spark, data_dir, run)
    starts = write_table(km.seeded_starts(rows), f"{run}/starting_centroids")
    return run, rows, starts


def init_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two distinct seeded rows per site; sites with fewer rows are reported."""
    run, rows, starts = _starts(spark, data_dir, "init_centroids")
    write_table(km.short_clients(rows), f"{run}/short_clients")
    return starts


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    run, rows, starts = _starts(spark, data_dir, "kmeans_assign")
    return km.assign(rows, km.as_matrix(starts)).select(
        "sample_id", "client_id", "cluster_id", "sq_distance")


def kmeans_update(spark: SparkSession, data_dir: str) -> DataFrame:
    run, rows, starts = _starts(spark, data_dir, "kmeans_update")
    cents = km.as_matrix(starts)
    return km.matrix_long(km.update(km.assign(rows, cents), cents))


def _fit(spark, data_dir, job, final_cost=False):
    run, rows, starts = _starts(spark, data_dir, job)
    hist = km.iterate(rows, km.as_matrix(starts), run, final_cost=final_cost)
    return run, hist


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten iterations per site; centroids are written after each one."""
    run, hist = _fit(spark, data_dir, "kmeans_fit")
    return km.matrix_long(hist.filter(F.col("iteration") == km.ITERATIONS))


def kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per site after each of iterations 0…10."""
    run, hist = _fit(spark, data_dir, "kmeans_cost", final_cost=True)
    before = hist.select("client_id", (F.col("iteration") - 1).alias("iteration"), "cost")
    last = hist.filter(F.col("iteration") == km.ITERATIONS).select(
        "client_id", "iteration", F.col("final_cost").alias("cost"))
    return before.unionByName(last).select("client_id", F.col("iteration").cast("int"), "cost")


def fed_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten local iterations per site, then centroids averaged by index."""
    run, hist = _fit(spark, data_dir, "fed_kmeans")
    final = write_table(hist.filter(F.col("iteration") == km.ITERATIONS)
                        .select("client_id", "cents", "members"), f"{run}/client_centroids")
    return write_table(km.average_by_index(final), f"{run}/merged_centroids")


def fed_kmeans_shared_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sites start from the same two seeded rows of the whole table."""
    run = new_run_dir(spark, "fed_kmeans_shared_start")
    rows = _rows(spark, data_dir, run)
    shared = (rows.withColumn("_u", uniform("kshared", "sample_id"))
              .orderBy("_u", "sample_id").limit(km.K)
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("_u", "sample_id", "features"))),
                               lambda e: e["features"]).alias("cents")))
    shared = write_table(shared, f"{run}/shared_start")
    clients = rows.select("client_id").distinct()
    start = clients.join(F.broadcast(shared), how="cross")
    hist = km.iterate(rows, start, run)
    final = hist.filter(F.col("iteration") == km.ITERATIONS).select("client_id", "cents", "members")
    return write_table(km.average_by_index(final), f"{run}/merged_centroids")
