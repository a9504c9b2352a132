"""Storing every merged model and pool, and scoring from what is stored alone."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedframe.operators import merge, pools
from fedframe.operators.kernel import kernel_scores
from fedframe.plans.boost_jobs import STUMP_QUORUM
from fedframe.plans.kernel_jobs import support_with_weights
from fedframe.plans.tree_jobs import FOREST_QUORUM, vote_result
from fedframe.plans.update_jobs import kmeans_answers, linear_answers
from fedframe.session import new_run_dir, read_table, write_table
from fedframe.sources.requests import clean_requests
from fedframe.sources.store import newest_version, publish
from fedframe.sources.updates import accepted
from fedframe.sources.uploads import accepted_forests, accepted_stumps, stump_rows, tree_nodes

SCHEMAS = {
    "merged_models": "model_id string, idx long, value double, n_updates long",
    "forest_pool": "update_seq long, client_id long, tree_id int, node_id long, feature_index int, "
                   "threshold double, prediction double",
    "stump_pool": "update_seq long, client_id long, round int, feature_index int, threshold double, alpha double",
    "kernel_support": "support_idx long, features array<double>",
}


class StoredModels(NamedTuple):
    """One version of all models."""

    merged_models: DataFrame
    forest_pool: DataFrame
    stump_pool: DataFrame
    kernel_support: DataFrame


def store_models(spark: SparkSession, data_dir: str, path: str) -> None:
    """Merge and pool all accepted uploads and publish them as the next version under ``path``."""
    publish(spark, path, {
        "merged_models": merge.fedavg(accepted(spark, data_dir)),
        "forest_pool": accepted_forests(tree_nodes(spark, data_dir)).distinct(),
        "stump_pool": accepted_stumps(stump_rows(spark, data_dir)).distinct(),
        "kernel_support": read_table(spark, data_dir, "kernel_support").select("support_idx", "features"),
    }, {"merged_models": ["model_id"]})


def load_models(spark: SparkSession, path: str, version: int | None = None) -> StoredModels:
    """The newest version of the stored models, or the one with the number ``version``."""
    folder = newest_version(spark, path, version)
    if folder is None:
        raise ValueError(f"no models are stored in {path}")
    tables = {name: spark.read.schema(schema).parquet(f"{folder}/{name}") for name, schema in SCHEMAS.items()}
    tables["merged_models"] = tables["merged_models"].select("model_id", "idx", "value", "n_updates")
    return StoredModels(**tables)


def model_store(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store all models and pools, then return the merged models reloaded."""
    path = path or new_run_dir(spark, "model_store")
    store_models(spark, data_dir, path)
    return load_models(spark, path).merged_models


def stored_answers(requests: DataFrame, models: StoredModels) -> DataFrame:
    """Every model's answer to each request (request_id, features).

    An answer is null where its model is missing or a pool has not met its quorum.
    """
    merged = write_table(models.merged_models, new_run_dir(requests.sparkSession, "merged-models"))
    answers = [linear_answers(requests, merged), kmeans_answers(requests, merged).select("request_id", "cluster_id")]
    kernel = support_with_weights(models.kernel_support, merged.where("model_id = 'kernel_svm'"))
    if kernel is not None:
        answers.append(kernel_scores(requests, kernel, ["request_id"]).withColumnRenamed("score", "kernel_score"))
    if models.forest_pool.select("update_seq").distinct().count() >= FOREST_QUORUM:
        votes = vote_result(pools.forest_votes(requests, models.forest_pool, ["update_seq", "tree_id"]))
        answers.append(votes.select("request_id", F.col("prediction").alias("forest_prediction")))
    if models.stump_pool.count() >= STUMP_QUORUM:
        answers.append(pools.stump_scores(requests, models.stump_pool).withColumnRenamed("score", "stump_score"))
    joined = requests.select("request_id")
    for answer in answers:
        joined = joined.join(answer, "request_id", "left")
    for name in ("kernel_score", "forest_prediction", "stump_score"):
        if name not in joined.columns:
            joined = joined.withColumn(name, F.lit(None).cast("double"))
    side = F.when(F.col("stump_score") >= 0, 1.0).when(F.col("stump_score") < 0, -1.0)
    return joined.select("request_id", "linreg_score", "logreg_probability", "lsvm_class", "kernel_score",
                         "cluster_id", "forest_prediction", "stump_score", side.alias("stump_prediction"))


def score_stored(spark: SparkSession, data_dir: str, path: str, version: int | None = None) -> DataFrame:
    """Score the requests of ``data_dir`` by the models stored under ``path``; no upload is read."""
    requests = write_table(clean_requests(spark, data_dir), new_run_dir(spark, "requests"))
    return write_table(stored_answers(requests, load_models(spark, path, version)), new_run_dir(spark, "stored-scores"))


def score_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all models of ``data_dir``, then score its requests from the store."""
    path = new_run_dir(spark, "model_store")
    store_models(spark, data_dir, path)
    return score_stored(spark, data_dir, path)
