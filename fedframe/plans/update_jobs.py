"""Jobs over the upload log: validation, merges, per-site tables, scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedframe.functions.vectors import WIDTH, dot, sigmoid, sign_ge0, sqdist
from fedframe.operators import merge
from fedframe.session import new_run_dir, write_table
from fedframe.sources.requests import clean_requests
from fedframe.sources.store import newest_version, publish
from fedframe.sources.updates import (accepted, long_form, normalized, read_updates,
                                      validated_updates)

MAX_INLINE_MODEL = 100_000


def validate_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every upload; rejected ones go to a quarantine table."""
    run = new_run_dir(spark, "validate_updates")
    v = write_table(validated_updates(spark, data_dir), f"{run}/validated")
    write_table(v.filter(~F.col("accepted")), f"{run}/quarantine")
    write_table(v.filter("accepted"), f"{run}/accepted")
    return v.select("update_seq", "client_id", "model_id", "dim", "accepted", "reason")


def fedavg(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.fedavg(accepted(spark, data_dir))


def fedavg_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.fedavg_weighted(accepted(spark, data_dir))


def fedavg_running(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.fedavg_running(validated_updates(spark, data_dir))


def centroid_average(spark: SparkSession, data_dir: str) -> DataFrame:
    km = accepted(spark, data_dir).filter(F.col("model_id") == "kmeans")
    return merge.centroid_average(merge.fedavg(km))


def updates_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return long_form(normalized(read_updates(spark, data_dir))).select(
        "update_seq", "client_id", "model_id", "dim", "idx", "value")


def latest_client_models(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Upsert each site's newest accepted model into the per-site table kept in the folder ``store``.

    Each run merges into the newest version there and publishes the next one.
    Without ``store`` the table starts in a fresh folder.
    """
    store = store or new_run_dir(spark, "latest_client_models")
    known = newest_version(spark, store)
    current = spark.read.parquet(f"{known}/client_models") if known else None
    return publish(spark, store, {"client_models": merge.upsert_latest(current, accepted(spark, data_dir))})["client_models"]


def approx_distinct_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.approx_distinct_clients(accepted(spark, data_dir))


def merged_vectors(merged: DataFrame, families: list[str]) -> dict:
    """Merged model of each family as a list of floats (absent: None).

    Merged models are small (one number per element); they are read back
    and inlined as literals into the scoring expressions.
    """
    merged = merged.filter(F.col("model_id").isin(*families))
    sizes = merged.groupBy("model_id").count().collect()
    if any(r["count"] > MAX_INLINE_MODEL for r in sizes):
        raise ValueError("merged model too large to inline")
    out = {f: None for f in families}
    rows = merged.collect()
    for f in families:
        vals = sorted((r.idx, r.value) for r in rows if r.model_id == f)
        if vals:
            out[f] = [v for _, v in vals]
    return out


def _lit_vector(v):
    return F.array(*[F.lit(float(x)) for x in v])


def linear_answers(requests: DataFrame, merged: DataFrame) -> DataFrame:
    """Score requests with the merged linreg, logreg and linear SVM models; null without a model."""
    m = merged_vectors(merged, ["linreg", "logreg", "lsvm"])
    for family, weights in m.items():
        if weights and len(weights) != WIDTH:
            raise ValueError(f"the merged {family} model has {len(weights)} weights, requests have {WIDTH} features")
    scores = {f: dot("features", _lit_vector(w)) if w else F.lit(None).cast("double") for f, w in m.items()}
    lsvm_class = sign_ge0(scores["lsvm"]) if m["lsvm"] else scores["lsvm"]
    return requests.select("request_id", scores["linreg"].alias("linreg_score"),
                           sigmoid(scores["logreg"]).alias("logreg_probability"), lsvm_class.alias("lsvm_class"))


def score_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear_answers(clean_requests(spark, data_dir), merge.fedavg(accepted(spark, data_dir)))


def nearest_of_two(x, c0, c1, width: int = WIDTH):
    d0, d1 = sqdist(x, c0, width), sqdist(x, c1, width)
    cluster = F.when(d1 < d0, F.lit(1)).otherwise(F.lit(0))
    return cluster, F.least(d0, d1)


def score_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    return kmeans_answers(clean_requests(spark, data_dir), merge.fedavg(accepted(spark, data_dir)))


def kmeans_answers(req: DataFrame, merged: DataFrame, width: int = WIDTH) -> DataFrame:
    """Assign each request to the nearest merged centroid; no rows without a model."""
    m = merged_vectors(merged, ["kmeans"])["kmeans"]
    if not m:
        return req.limit(0).select("request_id", F.lit(0).alias("cluster_id"),
                                   F.lit(0.0).alias("sq_distance"))
    if len(m) % width:
        raise ValueError(f"the merged kmeans model has {len(m)} elements, not a multiple of {width} features")
    k = len(m) // width
    cents = [_lit_vector(m[c * width:(c + 1) * width]) for c in range(k)]
    dists = [sqdist("features", c, width) for c in cents]
    best = F.lit(0)
    best_d = dists[0]
    for c in range(1, k):
        best = F.when(dists[c] < best_d, F.lit(c)).otherwise(best)
        best_d = F.least(best_d, dists[c])
    return req.select("request_id", best.cast("int").alias("cluster_id"),
                      best_d.alias("sq_distance"))
