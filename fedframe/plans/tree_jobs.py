"""Jobs for per-site decision trees and random forests and their pool."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedframe.functions.vectors import WIDTH
from fedframe.operators import importance, pools, trees
from fedframe.operators.ranking import RANGE_WIDTH, rank_within, value_ranges
from fedframe.session import join_small, new_run_dir, spread, write_table
from fedframe.sources.requests import clean_requests
from fedframe.sources.samples import family_rows, read_samples, with_row_idx

FOREST_QUORUM = 2


def _signed(spark, data_dir, run=None, chosen=None):
    samples = read_samples(spark, data_dir)
    samples = samples if chosen is None else samples.where(chosen)
    rows = with_row_idx(family_rows(samples, "signed")).select(
        "client_id", "sample_id", "row_idx", "features", F.col("label").alias("y"))
    return write_table(rows, f"{run}/training_rows") if run else rows


def gini_impurity(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = family_rows(read_samples(spark, data_dir), "signed")
    agg = rows.groupBy("client_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                        F.count_if(F.col("label") > 0).alias("n_pos"))
    return agg.withColumn("gini", trees.gini(F.col("n_pos"), F.col("n_rows")))


def _single_tree_rows(rows: DataFrame) -> DataFrame:
    return rows.select("client_id", F.lit(0).alias("tree_id"), "row_idx", "features", "ranges", "y",
                       F.lit(1).cast("long").alias("mult"), F.col("row_idx").alias("first"))


def _root_splits(rows: DataFrame, range_rows: int = RANGE_WIDTH) -> DataFrame:
    rows, ranged = value_ranges(rows, WIDTH, range_rows)
    roots = _single_tree_rows(rows).withColumn("node_id", F.lit(1).cast("long"))
    return trees.best_splits(join_small(roots, trees.node_totals(roots), trees.NODE_KEY), ranged=ranged)


def best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = write_table(_signed(spark, data_dir), new_run_dir(spark, "best_split"))
    return _root_splits(rows).select("client_id", "feature_index", "threshold", "weighted_gini", "n_left", "n_right")


def threshold_split(spark: SparkSession, data_dir: str, feature: int = 2,
                    threshold: float = 0.0) -> DataFrame:
    """Send rows to node 2 (x[f] ≤ t) or 3, ranking rows within each side."""
    rows = _signed(spark, data_dir).withColumn(
        "node_id", F.when(F.col("features")[feature] <= threshold, 2).otherwise(3).cast("long"))
    return rank_within(rows, ["client_id", "node_id"], "row_idx", "side_idx").select(
        "sample_id", "client_id", "node_id", "side_idx")


def bootstrap_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return trees.bootstrap(_signed(spark, data_dir))


def _grow(rows: DataFrame, run: str, tree_rows: Callable[[DataFrame], DataFrame],
          task_rows: int = trees.TASK_ROWS, n_trees: int = 0) -> DataFrame:
    """The written node table of all sites; ``tree_rows`` makes the rows of a site's trees from its own.

    A tree of a site with at most ``task_rows`` rows is grown in one task.  Larger
    sites are split level by level until their nodes have that size.  With ``n_trees``, trees are
    grown from as many bootstrap samples of each site, as ``tree_rows`` makes them too.
    """
    sizes = write_table(rows.groupBy("client_id").agg(F.count(F.lit(1)).alias("_n")), f"{run}/site_sizes")
    large = write_table(sizes.where(F.col("_n") > task_rows).select("client_id"), f"{run}/large_sites")
    if large.isEmpty():
        small = rows
    else:
        small = join_small(rows, large, "client_id", "left_anti")
        ordered, ranged = value_ranges(join_small(rows, large, "client_id", "left_semi"), WIDTH)
        trees.grow(tree_rows(ordered), f"{run}/large", ranged=ranged, task_rows=task_rows)
    if n_trees:
        grown = trees.grow_forests(small, sizes, n_trees, trees.MAX_DEPTH)
    else:
        roots = tree_rows(small.withColumn("ranges", F.lit(None))).withColumn("node_id", F.lit(1).cast("long"))
        grown = trees.grow_nodes(roots, trees.MAX_DEPTH)
    nodes = write_table(grown, f"{run}/small/nodes")
    return nodes if large.isEmpty() else nodes.unionByName(
        rows.sparkSession.read.parquet(f"{run}/large/nodes").select(*nodes.columns))


def _tree_fit(spark, data_dir, job):
    run = new_run_dir(spark, job)
    rows = _signed(spark, data_dir, run)
    return run, rows, _grow(rows, f"{run}/tree", _single_tree_rows)


def tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Gini tree of depth ≤ 10 per site; the node table is written."""
    run, _, nodes = _tree_fit(spark, data_dir, "tree_fit")
    return nodes.select("client_id", "node_id", "feature_index", "threshold", "prediction")


def _bagged_rows(rows: DataFrame, draws: DataFrame) -> DataFrame:
    key = ["client_id", "row_idx"]
    return spread(rows, *key).join(draws, key).select(
        "client_id", "tree_id", "row_idx", "features", "ranges", "y",
        F.col("multiplicity").alias("mult"), F.col("first_draw").alias("first"))


def _forest(spark, data_dir, job, approx=False, chosen=None):
    run = new_run_dir(spark, job)
    rows = _signed(spark, data_dir, run, chosen)
    grown = rows
    if approx:
        cands = write_table(trees.quantile_candidates(rows), f"{run}/split_candidates")
        grown = write_table(trees.quantize(rows, cands), f"{run}/quantized_rows")
    return run, rows, _grow(grown, f"{run}/forest", lambda part: _bagged_rows(part, trees.bootstrap(part)),
                            n_trees=trees.N_TREES)


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five bootstrap Gini trees per site using every feature at each node."""
    _, _, nodes = _forest(spark, data_dir, "forest_fit")
    return nodes.select("client_id", "tree_id", "node_id", "feature_index", "threshold", "prediction")


def approx_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest whose split thresholds are per-site approximate quantiles.

    Each (node, feature) then holds at most 32 candidate values, so no
    window ever holds a large site's distinct values.
    """
    _, _, nodes = _forest(spark, data_dir, "approx_forest_fit", approx=True)
    return nodes.select("client_id", "tree_id", "node_id", "feature_index", "threshold", "prediction")


def approx_split_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = family_rows(read_samples(spark, data_dir), None)
    return trees.quantile_candidates(rows)


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    run, rows, nodes = _tree_fit(spark, data_dir, "tree_predict")
    return pools.own_votes(rows, nodes).select(
        "sample_id", "client_id", F.when(F.col("votes_pos") > 0, 1.0).otherwise(-1.0).alias("prediction"))


def forest_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority of each site's five trees on its own rows; ties give −1."""
    run, rows, nodes = _forest(spark, data_dir, "forest_vote")
    return pools.own_votes(rows, nodes).select(
        "sample_id", "client_id", "votes_pos",
        F.when(F.col("votes_pos") > F.col("votes_neg"), 1.0).otherwise(-1.0).alias("prediction"))


def vote_result(votes: DataFrame) -> DataFrame:
    return votes.select("request_id",
                        F.when(F.col("votes_pos") > F.col("votes_neg"), 1.0).otherwise(-1.0)
                        .alias("prediction"), "votes_pos", "votes_neg")


def fed_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site's forest is pooled; requests are scored by majority vote
    once the pool holds two forests."""
    run, rows, nodes = _forest(spark, data_dir, "fed_forest")
    pool = write_table(nodes.withColumn("update_seq", F.col("client_id")), f"{run}/forest_pool")
    n_forests = pool.select("client_id").distinct().count()
    req = clean_requests(spark, data_dir)
    if n_forests < FOREST_QUORUM:
        return req.limit(0).select("request_id", F.lit(0.0).alias("prediction"),
                                   F.lit(0).cast("long").alias("votes_pos"),
                                   F.lit(0).cast("long").alias("votes_neg"))
    return vote_result(pools.forest_votes(req, pool, ["update_seq", "tree_id"]))


def _held_out(spark: SparkSession, data_dir: str, job: str) -> tuple[str, DataFrame, DataFrame]:
    """Run folder, the pool that sites trained on four fifths of all rows, and the other rows.

    There are no other rows to predict while the pool lacks its quorum.
    """
    held = F.pmod("sample_id", F.lit(5)) == 0
    run, _, nodes = _forest(spark, data_dir, job, chosen=~held)
    pool = write_table(nodes.withColumn("update_seq", F.col("client_id")), f"{run}/forest_pool")
    tests = family_rows(read_samples(spark, data_dir).where(held), "signed")
    return run, pool, tests if pool.select("client_id").distinct().count() >= FOREST_QUORUM else tests.limit(0)


def fed_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the held-out fifth of all rows by the forests that sites trained on the rest.

    Accuracy is the mean of ``correct``; it is written to the run's ``accuracy`` table.
    """
    run, pool, tests = _held_out(spark, data_dir, "fed_forest_holdout")
    votes = pools.forest_votes(tests.select(F.col("sample_id").alias("request_id"), "features"), pool,
                               ["update_seq", "tree_id"])
    predicted = (F.col("votes_pos") > F.col("votes_neg")).cast("int")
    result = write_table(tests.join(votes.withColumnRenamed("request_id", "sample_id"), "sample_id").select(
        "sample_id", "votes_pos", "votes_neg", predicted.alias("prediction"),
        (predicted == (F.col("label") > 0).cast("int")).alias("correct")), f"{run}/predictions")
    write_table(result.agg(F.avg(F.col("correct").cast("double")).alias("accuracy")), f"{run}/accuracy")
    return result


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the pooled forest's held-out accuracy falls when one feature is scrambled.

    The trees are trained once, on unchanged rows.
    """
    run, pool, tests = _held_out(spark, data_dir, "feature_importance")
    return importance.scrambled_accuracies(write_table(tests, f"{run}/held_out"), pool, ["update_seq", "tree_id"])
