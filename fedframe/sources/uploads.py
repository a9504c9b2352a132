"""Uploaded forests and boosting stumps: de-duplication and acceptance.

A forest (one update_seq) is accepted when every node is well formed: a
feature index of −1 (leaf) or 0–7, a non-NaN threshold and both children
on split nodes, a ±1 prediction on leaves, and a split-node parent for
every node but the root.  The checks are joins on the node keys, so the
work spreads over all nodes whatever the number of uploads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedframe.functions.vectors import WIDTH, finite
from fedframe.session import read_table

TREE_KEY = ["update_seq", "tree_id", "node_id"]


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tree_uploads").dropDuplicates(TREE_KEY)


def forest_verdicts(nodes: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row per upload: update_seq, client_id, accepted, bad_nodes."""
    kids = (nodes.filter(F.col("node_id") > 1)
            .groupBy("update_seq", "tree_id", F.expr("node_id div 2").alias("node_id"))
            .agg(F.max(F.when(F.col("node_id") % 2 == 0, 1).otherwise(0)).alias("has_left"),
                 F.max(F.when(F.col("node_id") % 2 == 1, 1).otherwise(0)).alias("has_right")))
    parents = nodes.select("update_seq", "tree_id", F.col("node_id").alias("_pid"),
                           (F.col("feature_index") >= 0).alias("parent_split"))
    checked = (nodes.join(kids, TREE_KEY, "left")
               .withColumn("_pid", F.expr("node_id div 2"))
               .join(parents, ["update_seq", "tree_id", "_pid"], "left"))
    split = F.col("feature_index") >= 0
    bad = ((F.col("feature_index") < -1) | (F.col("feature_index") >= width)
           | (split & (F.isnan("threshold") | F.coalesce(F.col("has_left"), F.lit(0)).eqNullSafe(0)
                       | F.coalesce(F.col("has_right"), F.lit(0)).eqNullSafe(0)))
           | ((F.col("feature_index") == -1) & ~F.col("prediction").isin(-1.0, 1.0))
           | ((F.col("node_id") != 1) & ~F.coalesce(F.col("parent_split"), F.lit(False))))
    return (checked.groupBy("update_seq").agg(
        F.first("client_id").alias("client_id"),
        F.count_if(bad).alias("bad_nodes"))
        .withColumn("accepted", F.col("bad_nodes") == 0))


def accepted_forests(nodes: DataFrame) -> DataFrame:
    ok = forest_verdicts(nodes).filter("accepted").select("update_seq")
    return nodes.join(ok, "update_seq", "left_semi").select(
        "update_seq", "client_id", "tree_id", "node_id", "feature_index", "threshold", "prediction")


def stump_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stump_uploads").dropDuplicates(["update_seq", "round"])


def stump_verdicts(stumps: DataFrame, width: int = WIDTH) -> DataFrame:
    good = ((F.col("feature_index") >= 0) & (F.col("feature_index") < width)
            & finite(F.col("threshold")) & finite(F.col("alpha")))
    return (stumps.groupBy("update_seq").agg(
        F.first("client_id").alias("client_id"),
        F.count(F.lit(1)).alias("n_stumps"),
        F.count_if(~good).alias("bad_stumps"))
        .withColumn("accepted", F.col("bad_stumps") == 0))


def accepted_stumps(stumps: DataFrame) -> DataFrame:
    ok = stump_verdicts(stumps).filter("accepted").select("update_seq")
    return stumps.join(ok, "update_seq", "left_semi").select(
        "update_seq", "client_id", "round", "feature_index", "threshold", "alpha")
