"""Jobs over the wide labeled extract, and seeded shuffling."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fedframe.functions.seeded import normal_weight, uniform
from fedframe.functions.vectors import finite
from fedframe.operators import gram_kernel
from fedframe.session import join_small, new_run_dir, write_table
from fedframe.sources import wide
from fedframe.sources.samples import family_rows, read_samples, with_row_idx

MAX_BATCH_ROWS = 10_000


def load_labeled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide extract by position; rejected rows are quarantined."""
    run = new_run_dir(spark, "load_labeled_csv")
    raw = wide.read_labeled_parquet(spark, f"{data_dir}/wide_records.parquet")
    write_table(wide.rejected_rows(raw), f"{run}/quarantine")
    return write_table(wide.accepted_rows(raw), f"{run}/samples")


def wide_kernel_svm(spark: SparkSession, data_dir: str, batch_size: int = 100,
                    max_batches: int = 3, eta: float = 0.01, gamma: float = 0.1) -> DataFrame:
    """The extract is both the support and the one client's training rows.

    Weights live in a long table (one row per record) because they grow
    with the data; each batch costs two distributed passes over it.
    """
    run = new_run_dir(spark, "wide_kernel_svm")
    raw = wide.read_labeled_parquet(spark, f"{data_dir}/wide_records.parquet")
    rows = write_table(wide.accepted_rows(raw), f"{run}/samples")
    n = rows.count()
    n_batches = min(max_batches, n // batch_size)
    if batch_size * n_batches > MAX_BATCH_ROWS:
        raise ValueError("batches too large to ship to tasks")
    weights = rows.select("record_code", "row_idx", "features",
                          normal_weight(F.lit(0), "row_idx").alias("w"))
    weights = write_table(weights, f"{run}/weights/start")
    snapshots = []
    for b in range(n_batches):
        batch = sorted(rows.filter((F.col("row_idx") >= b * batch_size)
                                   & (F.col("row_idx") < (b + 1) * batch_size))
                       .select("row_idx", "label", "features").collect(), key=lambda r: r.row_idx)
        x = np.array([r.features for r in batch], dtype=float)
        y = np.array([2.0 * r.label - 1.0 for r in batch])
        m, g = gram_kernel.gram_sums(weights, x, gamma)
        c = gram_kernel.recurrence(m, g, y, eta)
        weights = write_table(gram_kernel.apply_coefficients(weights, x, c, gamma),
                              f"{run}/weights/batch={b}")
        snapshots.append(weights.select("record_code", F.col("w").alias(f"w{b}")))
    if not snapshots:
        return rows.limit(0).select("record_code", F.lit(0.0).alias("weight"))
    merged = snapshots[0]
    for s in snapshots[1:]:
        merged = merged.join(s, "record_code")
    mean = sum(F.col(f"w{b}") for b in range(n_batches)) / F.lit(float(n_batches))
    return write_table(merged.select("record_code", mean.alias("weight")), f"{run}/merged_model")


def shuffle_rows(spark: SparkSession, data_dir: str, rows_per_range: int = 1 << 20) -> DataFrame:
    """Seeded permutation of each site's rows.

    new_idx ranks (u, row_idx) within the client.  u is uniform, so cutting
    (0, 1) into ⌈n/rows_per_range⌉ equal ranges per client gives balanced
    parts; each part is ranked by its own window and offset by the counts
    of the ranges before it.
    """
    rows = with_row_idx(family_rows(read_samples(spark, data_dir), "logistic")).select(
        "client_id", "row_idx", "sample_id", uniform("shuffle", "client_id", "row_idx").alias("_u"))
    n = rows.groupBy("client_id").agg(F.count(F.lit(1)).alias("_n"))
    parts = F.ceil(F.col("_n") / F.lit(rows_per_range))
    keyed = join_small(rows, n, "client_id").withColumn(
        "_r", F.floor(F.col("_u") * parts).cast("long"))
    local = keyed.withColumn("_l", F.row_number().over(
        Window.partitionBy("client_id", "_r").orderBy("_u", "row_idx")) - 1)
    counts = keyed.groupBy("client_id", "_r").agg(F.count(F.lit(1)).alias("_c"))
    offs = counts.withColumn("_o", F.coalesce(F.sum("_c").over(
        Window.partitionBy("client_id").orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))).drop("_c")
    return local.join(offs, ["client_id", "_r"]).select(
        "client_id", "row_idx", "sample_id", (F.col("_l") + F.col("_o")).cast("long").alias("new_idx"))


def wide_record_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out records of the wide extract: the higher, the likelier a positive target.

    The model is the direction of a first logistic step from zero over standardised
    features, which is each feature's correlation with the target.  It takes one pass
    of partial sums per feature.  Records are held out by a hash of their code, and
    only records with 200 finite features take part.
    """
    raw = wide.read_labeled_parquet(spark, f"{data_dir}/wide_records.parquet")
    rows = wide.positional(raw).dropDuplicates(["record_code"]).where(F.forall("features", finite))
    held = F.md5(F.col("record_code").cast("binary")).substr(1, 1).isin("0", "1", "2")
    cells = rows.where(~held & F.col("label").isin(0, 1)).select("label", F.posexplode("features").alias("f", "x"))
    found = cells.groupBy("f").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd"),
                                   F.covar_pop("x", "label").alias("covariance")).where("sd > 0").collect()
    score = F.lit(0.0)
    if found:
        weights = {r.f: r.covariance / r.sd ** 2 for r in found}
        shift = sum(weights[r.f] * r.mean for r in found)
        products = F.zip_with("features", F.array(*[F.lit(weights.get(f, 0.0)) for f in range(wide.N_FEATURES)]),
                              lambda x, w: x * w)
        score = F.aggregate(products, F.lit(-shift), lambda total, x: total + x)
    return rows.where(held).select("record_code", score.alias("score"))
