"""Jobs over uploaded forests and stumps: pooling, quorum and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedframe.operators import pools
from fedframe.operators.ranking import in_key_ranges, running_totals
from fedframe.plans.tree_jobs import FOREST_QUORUM, vote_result
from fedframe.plans.boost_jobs import STUMP_QUORUM
from fedframe.session import new_run_dir, write_table
from fedframe.sources.requests import clean_requests
from fedframe.sources.uploads import (accepted_forests, accepted_stumps, forest_verdicts,
                                      stump_rows, stump_verdicts, tree_nodes)


def forest_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node rows of every accepted forest; rejected forests are quarantined."""
    run = new_run_dir(spark, "forest_union")
    nodes = tree_nodes(spark, data_dir)
    verdicts = write_table(forest_verdicts(nodes), f"{run}/verdicts")
    write_table(nodes.join(verdicts.filter(~F.col("accepted")).select("update_seq"), "update_seq",
                           "left_semi"), f"{run}/quarantine")
    return write_table(accepted_forests(nodes), f"{run}/forest_pool")


def stump_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stumps of every accepted upload, unscaled; rejected uploads are quarantined."""
    run = new_run_dir(spark, "stump_union")
    stumps = stump_rows(spark, data_dir)
    verdicts = write_table(stump_verdicts(stumps), f"{run}/verdicts")
    write_table(stumps.join(verdicts.filter(~F.col("accepted")).select("update_seq"), "update_seq",
                            "left_semi"), f"{run}/quarantine")
    return write_table(accepted_stumps(stumps), f"{run}/stump_pool")


def _quorum(items: DataFrame, pool: str, quorum: int) -> DataFrame:
    """Final size and first arrival at which the running count reaches quorum."""
    ranged = in_key_ranges(items.withColumn("_pool", F.lit(pool)), "update_seq")
    run = running_totals(ranged, ["_pool"], "update_seq", ["items"])
    met = run.filter(F.col("cum_items") >= quorum).agg(F.min("update_seq").alias("met_at_seq"))
    size = items.agg(F.coalesce(F.sum("items"), F.lit(0)).cast("long").alias("pool_size"))
    return size.crossJoin(met).select(F.lit(pool).alias("pool"), "pool_size",
                                      F.lit(quorum).cast("long").alias("quorum"), "met_at_seq")


def quorum_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    forests = forest_verdicts(tree_nodes(spark, data_dir)).filter("accepted").select(
        "update_seq", F.lit(1).cast("long").alias("items"))
    stumps = stump_verdicts(stump_rows(spark, data_dir)).filter("accepted").select(
        "update_seq", F.col("n_stumps").cast("long").alias("items"))
    return _quorum(forests, "forest", FOREST_QUORUM).unionByName(_quorum(stumps, "stump", STUMP_QUORUM))


def pooled_forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    pool = accepted_forests(tree_nodes(spark, data_dir))
    req = clean_requests(spark, data_dir)
    if pool.select("update_seq").distinct().count() < FOREST_QUORUM:
        return req.limit(0).select("request_id", F.lit(0.0).alias("prediction"),
                                   F.lit(0).cast("long").alias("votes_pos"),
                                   F.lit(0).cast("long").alias("votes_neg"))
    return vote_result(pools.forest_votes(req, pool, ["update_seq", "tree_id"]))


def pooled_stump_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    pool = accepted_stumps(stump_rows(spark, data_dir))
    req = clean_requests(spark, data_dir)
    if pool.count() < STUMP_QUORUM:
        return req.limit(0).select("request_id", F.lit(0.0).alias("score"), F.lit(0.0).alias("prediction"))
    s = pools.stump_scores(req, pool)
    return s.select("request_id", "score",
                    F.when(F.col("score") >= 0, 1.0).otherwise(-1.0).alias("prediction"))
