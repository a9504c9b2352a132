"""Merging client models: averages, running averages, pools and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fedframe.operators.ranking import in_key_ranges, running_totals
from fedframe.session import join_small
from fedframe.sources.updates import long_form


def fedavg(accepted: DataFrame) -> DataFrame:
    """Element-wise unweighted mean of every accepted update of a family.

    Partial aggregation sums each element map-side, so the shuffle carries
    one row per (partition, family, element), not one per update.
    """
    return (long_form(accepted).groupBy("model_id", "idx")
            .agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("n_updates")))


def fedavg_weighted(accepted: DataFrame) -> DataFrame:
    """Mean weighted by n_samples; updates without a usable size are left out."""
    usable = accepted.filter(F.col("n_samples") >= 1)
    return (long_form(usable, ("n_samples",)).groupBy("model_id", "idx")
            .agg((F.sum(F.col("value") * F.col("n_samples")) / F.sum("n_samples")).alias("value"),
                 F.sum("n_samples").alias("total_samples"),
                 F.count(F.lit(1)).alias("n_updates")))


def centroid_average(merged_kmeans: DataFrame, width: int = 8) -> DataFrame:
    """Split a row-major centroid merge into (cluster_id, feature_index)."""
    return merged_kmeans.select(
        F.expr(f"CAST(idx div {width} AS INT)").alias("cluster_id"),
        F.expr(f"CAST(idx % {width} AS INT)").alias("feature_index"),
        "value", "n_updates")


def fedavg_running(validated: DataFrame) -> DataFrame:
    """After every arrival, the mean of the family's accepted updates so far.

    Rejected updates enter the running sums as null elements, so they see
    the unchanged mean.  Running sums are computed per element in two
    levels (see ``running_totals``) and folded back into one array per
    update.
    """
    validated = in_key_ranges(validated, "update_seq")
    dims = (validated.filter("accepted").groupBy("model_id")
            .agg(F.min_by("dim", "update_seq").alias("_fdim")))
    rows = join_small(validated, dims, "model_id", "left")
    acc = rows.filter("accepted").select(
        "update_seq", "_range", "model_id", F.posexplode("weights").alias("idx", "value"),
        F.lit(1).alias("one"))
    rej = (rows.filter(~F.col("accepted") & F.col("_fdim").isNotNull())
           .select("update_seq", "_range", "model_id",
                   F.explode(F.sequence(F.lit(0), (F.col("_fdim") - 1).cast("int"))).alias("idx"),
                   F.lit(None).cast("double").alias("value"), F.lit(None).cast("int").alias("one")))
    run = running_totals(acc.unionByName(rej), ["model_id", "idx"], "update_seq", ["value", "one"])
    per_update = (run.groupBy("update_seq").agg(
        F.max("cnt_one").alias("n_accepted"),
        F.array_sort(F.collect_list(F.struct(
            "idx", F.try_divide("cum_value", "cnt_one").alias("mean")))).alias("_el")))
    out = (validated.select("update_seq", "model_id", "accepted")
           .join(per_update, "update_seq", "left"))
    return out.select(
        "update_seq", "model_id", "accepted",
        F.coalesce(F.col("n_accepted"), F.lit(0)).cast("long").alias("n_accepted"),
        F.when(F.col("n_accepted") > 0, F.transform("_el", lambda e: e["mean"]))
        .alias("running_weights"))


def latest_models(accepted: DataFrame) -> DataFrame:
    """Newest accepted update per (client_id, model_id)."""
    return (accepted.groupBy("client_id", "model_id")
            .agg(F.max_by(F.struct("update_seq", "weights", "n_samples"), "update_seq").alias("m"))
            .select("client_id", "model_id", "m.update_seq", "m.weights", "m.n_samples"))


def upsert_latest(current: DataFrame | None, accepted: DataFrame) -> DataFrame:
    """Merge new accepted updates into a per-site model table; newer wins."""
    fresh = latest_models(accepted)
    if current is None:
        return fresh
    both = current.select(*fresh.columns).unionByName(fresh)
    return latest_models(both)


def approx_distinct_clients(accepted: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct uploading sites per family with a mergeable HLL sketch.

    The sketch keeps exact coupons for small counts and has about 0.8%
    relative error for large ones at lgK = 14.
    """
    return (accepted.groupBy("model_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("client_id", lg_k)).alias("n_clients")))
